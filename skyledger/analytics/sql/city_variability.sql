-- uses: facts
SELECT city_slug, count(*) AS facts, stddev_samp(temp_min) AS sd_temp_min,
       stddev_samp(temp_max) AS sd_temp_max, stddev_samp(temp_mean) AS sd_temp_mean,
       stddev_samp(precipitation) AS sd_precipitation, stddev_samp(humidity) AS sd_humidity,
       stddev_samp(pressure) AS sd_pressure, stddev_samp(wind_speed) AS sd_wind_speed,
       avg(temp_max - temp_min) AS mean_range, avg(rainy_day) AS rainy_share
FROM facts
GROUP BY city_slug
