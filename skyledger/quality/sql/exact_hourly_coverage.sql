-- The true figures that approx_hourly_coverage estimates.
SELECT year(obs_ts) AS year, month(obs_ts) AS month, count(*) AS row_count,
       count(DISTINCT city) AS cities, count(DISTINCT (city, obs_ts)) AS city_hours
FROM hourly_readings
GROUP BY ROLLUP (1, 2)
