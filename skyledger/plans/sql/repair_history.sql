-- uses: history_compact
WITH plausible AS (
    SELECT city_slug, obs_date, source, history_compact AS stored,
           if(temp_min BETWEEN -90 AND 60, temp_min, NULL) AS low, if(temp_max BETWEEN -90 AND 60, temp_max, NULL) AS high
    FROM history_compact
), remaining AS (
    SELECT city_slug, obs_date, if(low > high, NULL, low) AS temp_min, if(low > high, NULL, high) AS temp_max,
           if(stored.precipitation >= 0, stored.precipitation, NULL) AS precipitation,
           if(stored.humidity BETWEEN 0 AND 100, stored.humidity, NULL) AS humidity,
           if(stored.pressure BETWEEN 850 AND 1100, stored.pressure, NULL) AS pressure,
           if(stored.wind_speed >= 0, stored.wind_speed * if(source = 'openweather', 3.6, 1), NULL) AS wind_speed,
           source, stored
    FROM plausible
), spans AS (
    SELECT city_slug, measure, obs_date, value,
           lead(obs_date) OVER series - obs_date AS span, lead(value) OVER series AS next_value
    FROM remaining UNPIVOT (value FOR measure IN (temp_min, temp_max, humidity, pressure, wind_speed))
    WINDOW series AS (PARTITION BY city_slug, measure ORDER BY obs_date)
), estimates AS (
    SELECT city_slug, obs_date + step::INTEGER AS obs_date,
           map_from_entries(list((measure, value + (next_value - value) * step / span))) AS guess
    FROM spans JOIN range(1, 8) AS steps (step) ON step < span
    WHERE span <= 8
    GROUP BY 1, 2
)
SELECT city_slug, obs_date, coalesce(temp_min, guess['temp_min']) AS temp_min,
       coalesce(temp_max, guess['temp_max']) AS temp_max, precipitation,
       coalesce(humidity, guess['humidity']) AS humidity, coalesce(pressure, guess['pressure']) AS pressure,
       coalesce(wind_speed, guess['wind_speed']) AS wind_speed, source,
       concat_ws(',', if(stored.temp_min NOTNULL AND temp_min ISNULL, 'temp_min', NULL),
                 if(stored.temp_max NOTNULL AND temp_max ISNULL, 'temp_max', NULL),
                 if(stored.precipitation NOTNULL AND precipitation ISNULL, 'precipitation', NULL),
                 if(stored.humidity NOTNULL AND humidity ISNULL, 'humidity', NULL),
                 if(stored.pressure NOTNULL AND pressure ISNULL, 'pressure', NULL),
                 if(stored.wind_speed NOTNULL AND wind_speed ISNULL, 'wind_speed', NULL)) AS removed,
       coalesce(array_to_string([name FOR name IN ['temp_min', 'temp_max', 'humidity', 'pressure', 'wind_speed']
                                 IF guess[name] NOTNULL], ','), '') AS estimated
FROM remaining FULL JOIN estimates USING (city_slug, obs_date)
