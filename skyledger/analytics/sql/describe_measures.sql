-- uses: facts
SELECT city_slug, measure, count(*) AS facts, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS lowest, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS highest
FROM facts
UNPIVOT (value FOR measure IN (temp_min, temp_max, temp_mean, precipitation, humidity, pressure, wind_speed))
GROUP BY ALL
