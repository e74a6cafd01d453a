-- The latest load's row for each city and day, NaN as null.
SELECT * REPLACE (
    if(isnan(temp_min), NULL, temp_min) AS temp_min,
    if(isnan(temp_max), NULL, temp_max) AS temp_max,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude
)
FROM daily_readings
QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY fetched_at DESC, load_id DESC) = 1
