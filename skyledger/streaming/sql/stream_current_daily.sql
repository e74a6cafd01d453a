-- uses: decode_current
SELECT city_slug, obs_date, count(*) AS readings, min(temp_min) AS temp_min, max(temp_max) AS temp_max,
       max(precipitation) AS max_rain_1h, avg(humidity) AS humidity, avg(pressure) AS pressure,
       avg(wind_speed) AS wind_speed
FROM decode_current
GROUP BY ALL
