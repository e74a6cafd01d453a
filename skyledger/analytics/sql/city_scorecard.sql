-- uses: city_days
WITH years AS (
    SELECT a.city_slug, year(a.obs_date)::INTEGER AS year, count(a.temp) AS days, avg(a.temp) AS mean_temp,
           avg(abs(b.temp - a.temp)) AS mean_change, stddev_samp(a.temp) AS sd_temp
    FROM city_days AS a
    LEFT JOIN city_days AS b
           ON a.city_slug = b.city_slug AND b.obs_date = a.obs_date + 1 AND year(a.obs_date) = year(b.obs_date)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY round(mean_temp, 6) DESC) AS heat_rank,
       rank() OVER (PARTITION BY year ORDER BY round(mean_change, 6)) AS stability_rank,
       rank() OVER (PARTITION BY year ORDER BY round(sd_temp, 6) DESC) AS variability_rank
FROM years
WHERE days >= 300
