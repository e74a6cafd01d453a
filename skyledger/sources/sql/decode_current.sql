-- uses: checked_current
SELECT request_id, fetched_at, lower(replace(city, ' ', '_')) AS city_slug, fetched_at::DATE AS obs_date,
       (document ->> '$.main.temp_min')::DOUBLE AS temp_min,
       (document ->> '$.main.temp_max')::DOUBLE AS temp_max,
       coalesce((document ->> '$.rain.1h')::DOUBLE, 0) AS precipitation,
       (document ->> '$.main.humidity')::DOUBLE AS humidity,
       (document ->> '$.main.pressure')::DOUBLE AS pressure,
       (document ->> '$.wind.speed')::DOUBLE AS wind_speed,
       city, 'openweather' AS source, latitude, longitude
FROM checked_current
WHERE reason IS NULL
