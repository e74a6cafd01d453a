-- uses: dim_date, dim_city
WITH converted AS (
    SELECT * REPLACE (CASE source_id WHEN 2 THEN wind_speed * 3.6 ELSE wind_speed END AS wind_speed)
    FROM named_history
    WHERE source_id IS NOT NULL
), shortened AS (
    SELECT obs_date, city, latitude, longitude, source_id,
           round_even(COLUMNS(['temp_min', 'temp_max', 'precipitation', 'humidity', 'pressure',
                               'wind_speed']) * 100, 0) / 100 + 0.0 AS "\0"
    FROM converted
)
SELECT row_number() OVER (ORDER BY city_id, date_id, source_id, temp_min NULLS FIRST, temp_max NULLS FIRST,
                                   precipitation NULLS FIRST, humidity NULLS FIRST, pressure NULLS FIRST,
                                   wind_speed NULLS FIRST) AS id,
       date_id, city_id, source_id, obs_date, city, latitude, longitude, temp_min, temp_max,
       round_even((temp_min + temp_max) / 2 * 100, 0) / 100 + 0.0 AS temp_mean,
       precipitation, humidity, pressure, wind_speed, (precipitation > 0)::INTEGER AS rainy_day
FROM shortened JOIN dim_date USING (obs_date) JOIN dim_city USING (city, latitude, longitude)
