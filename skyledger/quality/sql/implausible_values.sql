-- uses: stored_history
SELECT city_slug, obs_date, source, rule, value
FROM stored_history UNPIVOT (value FOR rule IN (temp_min, temp_max, precipitation, humidity, pressure, wind_speed))
WHERE CASE WHEN rule IN ('temp_min', 'temp_max') THEN value NOT BETWEEN -90 AND 60
           WHEN rule = 'humidity' THEN value NOT BETWEEN 0 AND 100
           WHEN rule = 'pressure' THEN value NOT BETWEEN 850 AND 1100
           ELSE value < 0 END
UNION ALL
SELECT city_slug, obs_date, source, 'min_above_max', temp_min FROM stored_history WHERE temp_min > temp_max
