-- uses: archive_points
SELECT request_id, element, load_id, city, obs_ts, obs_ts::DATE AS obs_date,
       first_value AS humidity, second_value AS pressure, third_value AS wind_speed
FROM archive_points
WHERE feed = 'hourly'
