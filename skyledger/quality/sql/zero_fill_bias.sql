-- uses: stored_history
SELECT city_slug, measure, count(*) AS row_count, count(*) - count(value) AS missing,
       avg(value) AS mean_present, avg(coalesce(value, 0)) AS mean_filled
FROM stored_history
UNPIVOT INCLUDE NULLS (value FOR measure IN (temp_min, temp_max, precipitation, humidity, pressure, wind_speed))
WHERE obs_date IS NOT NULL AND source IN ('open-meteo', 'openweather')
GROUP BY ALL
