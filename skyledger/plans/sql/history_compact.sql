-- uses: stored_history
SELECT *, count(*) OVER (PARTITION BY city_slug, obs_date) AS copies
FROM stored_history
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_slug, obs_date
    ORDER BY CASE source WHEN 'open-meteo' THEN 0 WHEN 'openweather' THEN 1 ELSE 2 END,
             list_count([temp_min, temp_max, precipitation, humidity, pressure, wind_speed]) DESC,
             temp_min, temp_max, precipitation, humidity, pressure, wind_speed,
             latitude, longitude, city, source
) = 1
