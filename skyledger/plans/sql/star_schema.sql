-- uses: clean_observations
WITH dates AS (
    SELECT obs_date, row_number() OVER (ORDER BY obs_date) AS date_id
    FROM (SELECT DISTINCT obs_date FROM clean_observations)
), places AS (
    SELECT *, row_number() OVER (ORDER BY city, latitude NULLS FIRST, longitude NULLS FIRST) AS city_id
    FROM (SELECT DISTINCT city, latitude, longitude FROM clean_observations)
), sources (source_id, source) AS (
    VALUES (1::BIGINT, 'open-meteo'), (2, 'openweather')
)
SELECT row_number() OVER (ORDER BY city_id, date_id, source_id, temp_min NULLS FIRST, temp_max NULLS FIRST,
                                   precipitation NULLS FIRST, humidity NULLS FIRST, pressure NULLS FIRST,
                                   wind_speed NULLS FIRST) AS id,
       date_id, city_id, source_id, obs_date, city, places.latitude, places.longitude, temp_min, temp_max,
       round_even((temp_min + temp_max) / 2 * 100, 0) / 100 + 0.0 AS temp_mean,
       precipitation, humidity, pressure, wind_speed, coalesce(precipitation > 0, false)::INTEGER AS rainy_day
FROM clean_observations JOIN dates USING (obs_date) JOIN places USING (city) JOIN sources USING (source)
