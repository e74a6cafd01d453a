-- uses: archive_points
SELECT request_id, element, load_id, city, latitude, longitude, 'open-meteo' AS source,
       obs_ts::DATE AS obs_date, first_value AS temp_min, second_value AS temp_max,
       third_value AS precipitation
FROM archive_points
WHERE feed = 'daily'
