-- uses: history_file_rows
WITH filled AS (
    SELECT obs_date, source,
           replace(replace(replace(file_name, 'meteo_', ''), '.csv', ''), '_', ' ') AS stem,
           if('temperature_2m_min' IN header, coalesce(temp_min, 0), NULL) AS temp_min,
           if('temperature_2m_max' IN header, coalesce(temp_max, 0), NULL) AS temp_max,
           if('precipitation_sum' IN header, coalesce(precipitation, 0), NULL) AS precipitation,
           if('humidity' IN header, coalesce(humidity, 0), NULL) AS humidity,
           if('pressure' IN header, coalesce(pressure, 0), NULL) AS pressure,
           if('wind_speed' IN header, coalesce(wind_speed, 0), NULL) AS wind_speed,
           if('latitude' IN header, coalesce(latitude, 0), NULL) AS latitude,
           if('longitude' IN header, coalesce(longitude, 0), NULL) AS longitude
    FROM history_file_rows
)
SELECT obs_date,
       round_even(COLUMNS(['temp_min', 'temp_max', 'precipitation', 'humidity', 'pressure', 'wind_speed'])
                  * 100, 0) / 100 + 0.0 AS "\0",
       array_to_string([CASE WHEN regexp_matches(stem[i - 1], '\pL') THEN lower(stem[i])
                             ELSE upper(stem[i]) END
                        FOR i IN generate_series(1, length(stem))], '') AS city,
       source, latitude, longitude
FROM filled
