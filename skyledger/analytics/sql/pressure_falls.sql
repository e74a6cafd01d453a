-- uses: newest_hours
WITH falling AS (
    SELECT b.city, b.obs_ts, b.wind_speed, a.pressure - b.pressure AS fall,
           b.obs_ts - to_hours(row_number() OVER (PARTITION BY b.city ORDER BY b.obs_ts)) AS episode
    FROM newest_hours AS a JOIN newest_hours AS b ON a.city = b.city AND b.obs_ts = a.obs_ts + INTERVAL 24 HOUR
    WHERE fall >= 10
)
SELECT city, min(obs_ts) AS start_ts, max(obs_ts) AS end_ts, count(*) AS hours, max(fall) AS max_fall,
       max(wind_speed) AS max_wind
FROM falling
GROUP BY city, episode
