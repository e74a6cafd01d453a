-- uses: load_days, stored_history
WITH newest AS (
    SELECT * EXCLUDE (fetched_at, load_id, element) FROM load_days
    QUALIFY row_number() OVER (PARTITION BY city_slug, obs_date
                               ORDER BY fetched_at DESC, load_id DESC, element DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT * FROM stored_history ANTI JOIN newest USING (city_slug, obs_date)
