-- The latest load's row for each city and hour, NaN as null.
SELECT city, obs_ts,
       if(isnan(humidity), NULL, humidity) AS humidity,
       if(isnan(pressure), NULL, pressure) AS pressure,
       if(isnan(wind_speed), NULL, wind_speed) AS wind_speed
FROM hourly_readings
QUALIFY row_number() OVER (PARTITION BY city, obs_ts ORDER BY fetched_at DESC, load_id DESC) = 1
