-- uses: stored_history, decode_current
SELECT * FROM stored_history
UNION ALL
SELECT * EXCLUDE (request_id, fetched_at, landed_at)
         REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude)
FROM decode_current
JOIN (SELECT request_id, landed_at FROM checked_current) USING (request_id)
ANTI JOIN stored_history USING (city_slug, obs_date)
QUALIFY row_number() OVER (PARTITION BY city_slug, obs_date ORDER BY landed_at, request_id) = 1
