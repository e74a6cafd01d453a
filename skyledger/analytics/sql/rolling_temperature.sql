-- uses: city_days
SELECT city_slug, obs_date,
       avg(temp) OVER (series RANGE INTERVAL 6 DAY PRECEDING) AS mean_7,
       avg(temp) OVER (series RANGE INTERVAL 29 DAY PRECEDING) AS mean_30,
       avg(temp) OVER (series RANGE INTERVAL 364 DAY PRECEDING) AS mean_365,
       count(*) OVER (series RANGE INTERVAL 29 DAY PRECEDING) AS days_30,
       stddev_samp(temp) OVER (series RANGE INTERVAL 29 DAY PRECEDING) AS sd_30
FROM city_days
WHERE temp IS NOT NULL
WINDOW series AS (PARTITION BY city_slug ORDER BY obs_date)
