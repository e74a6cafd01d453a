-- uses: newest_days, hourly_to_daily
SELECT city, obs_date, load_id, fetched_at, temp_min, temp_max, precipitation, humidity, pressure,
       wind_speed, 'open-meteo' AS source, latitude, longitude
FROM newest_days LEFT JOIN hourly_to_daily USING (city, obs_date)
