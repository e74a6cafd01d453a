SELECT city, feed, latitude, longitude, start_date, end_date, variables, timezone, units, lang
FROM cities, (VALUES
    ('daily', DATE '2020-01-01', DATE '2025-07-03',
     'temperature_2m_min,temperature_2m_max,precipitation_sum', 'UTC', NULL, NULL),
    ('hourly', DATE '2020-01-01', DATE '2025-07-03',
     'relative_humidity_2m,pressure_msl,windspeed_10m', 'UTC', NULL, NULL),
    ('current', NULL, NULL, NULL, NULL, 'metric', 'fr')
) AS feeds (feed, start_date, end_date, variables, timezone, units, lang)
