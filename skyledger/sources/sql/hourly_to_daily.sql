-- uses: newest_hours
SELECT city, obs_ts::DATE AS obs_date, count(*) AS hours,
       avg(humidity) AS humidity, avg(pressure) AS pressure, avg(wind_speed) AS wind_speed
FROM newest_hours
GROUP BY ALL
