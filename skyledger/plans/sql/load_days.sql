-- uses: complete_loads, decode_archive_daily, decode_archive_hourly
-- The history rows of every complete load, with the place of each in its load and among the loads.
WITH means AS (
    SELECT request_id AS hourly, obs_date,
           avg(humidity) AS humidity, avg(pressure) AS pressure, avg(wind_speed) AS wind_speed
    FROM decode_archive_hourly
    GROUP BY ALL
)
SELECT city_slug, obs_date, temp_min, temp_max, precipitation, humidity, pressure, wind_speed,
       city, source, if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude,
       fetched_at, complete_loads.load_id, element
FROM complete_loads
JOIN decode_archive_daily ON request_id = daily
LEFT JOIN means USING (hourly, obs_date)
