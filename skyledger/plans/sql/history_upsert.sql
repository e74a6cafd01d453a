-- uses: stored_history, join_daily_hourly
WITH incoming AS (
    SELECT lower(replace(city, ' ', '_')) AS city_slug, obs_date, temp_min, temp_max, precipitation,
           humidity, pressure, wind_speed, city, source, latitude, longitude
    FROM join_daily_hourly
    QUALIFY row_number() OVER (PARTITION BY city_slug, obs_date ORDER BY fetched_at DESC, load_id DESC) = 1
)
SELECT *, 'updated' AS action FROM incoming SEMI JOIN stored_history USING (city_slug, obs_date)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN stored_history USING (city_slug, obs_date)
UNION ALL
SELECT *, 'kept' FROM stored_history ANTI JOIN incoming USING (city_slug, obs_date)
