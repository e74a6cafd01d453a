-- uses: decode_current
-- The first-fetched reading of each slug and day, as a history row.
SELECT * EXCLUDE (request_id, fetched_at)
FROM decode_current
QUALIFY row_number() OVER (PARTITION BY city_slug, obs_date ORDER BY fetched_at, request_id) = 1
