-- uses: facts, dim_date, dim_city
SELECT row_number() OVER (ORDER BY city_id, date_id, source_id, temp_min, temp_max, precipitation,
                                   humidity, pressure, wind_speed) AS id,
       date_id, city_id, source_id, obs_date, city, dim_city.latitude, dim_city.longitude,
       temp_min, temp_max, temp_mean, precipitation, humidity, pressure, wind_speed, rainy_day
FROM facts JOIN dim_date USING (obs_date) JOIN dim_city USING (city)
