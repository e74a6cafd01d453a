-- uses: facts
WITH months AS (
    SELECT city_slug, year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, count(*) AS facts,
           avg(temp_mean) AS mean_temp, sum(precipitation) AS total_precipitation,
           sum(rainy_day)::BIGINT AS rainy_days
    FROM facts
    GROUP BY ALL
)
SELECT this.*, earlier.mean_temp AS last_year_temp
FROM months AS this
LEFT JOIN months AS earlier
       ON this.city_slug = earlier.city_slug AND this.month = earlier.month AND this.year = earlier.year + 1
