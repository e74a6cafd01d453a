-- uses: fact_weather, new_days_only
WITH arrived AS (
    WITH city_history AS (SELECT * FROM new_days_only)
    SELECT * FROM (${facts})
), dates AS (
    SELECT obs_date, date_id FROM dim_date
    UNION ALL
    SELECT obs_date, (SELECT count(*) FROM dim_date) + row_number() OVER (ORDER BY obs_date)
    FROM (SELECT obs_date FROM arrived EXCEPT SELECT obs_date FROM dim_date)
), places AS (
    SELECT * FROM dim_city
    UNION ALL
    SELECT *, (SELECT count(*) FROM dim_city) + row_number() OVER (ORDER BY city, latitude, longitude)
    FROM (SELECT city, latitude, longitude FROM arrived EXCEPT SELECT city, latitude, longitude FROM dim_city)
)
SELECT (SELECT count(*) FROM fact_weather)
           + row_number() OVER (ORDER BY city_id, date_id, temp_min, temp_max, precipitation, humidity,
                                         pressure, wind_speed) AS id,
       date_id, city_id, source_id, obs_date, city, latitude, longitude,
       temp_min, temp_max, temp_mean, precipitation, humidity, pressure, wind_speed, rainy_day
FROM arrived JOIN dates USING (obs_date) JOIN places USING (city, latitude, longitude)
