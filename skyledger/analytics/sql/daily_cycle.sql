-- uses: newest_hours
SELECT city, hour(obs_ts)::INTEGER AS utc_hour, count(*) AS hours, avg(humidity) AS humidity,
       avg(pressure) AS pressure, avg(wind_speed) AS wind_speed, max(wind_speed) AS max_wind
FROM newest_hours
GROUP BY ALL
