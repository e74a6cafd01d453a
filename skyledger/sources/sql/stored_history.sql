-- The history with NaN as null.
SELECT * REPLACE (
    if(isnan(temp_min), NULL, temp_min) AS temp_min,
    if(isnan(temp_max), NULL, temp_max) AS temp_max,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(pressure), NULL, pressure) AS pressure,
    if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude
)
FROM city_history
