-- uses: facts
SELECT city_slug, source, year, month, count(*) AS facts, count(DISTINCT city_slug) AS cities,
       avg(temp_mean) AS mean_temp, min(temp_min) AS lowest_temp, max(temp_max) AS highest_temp,
       sum(precipitation) AS total_precipitation, sum(rainy_day)::BIGINT AS rainy_days
FROM (SELECT *, year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month FROM facts)
GROUP BY CUBE (city_slug, source), ROLLUP (year, month)
HAVING count(*) > 0
