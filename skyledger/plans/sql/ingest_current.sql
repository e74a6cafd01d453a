-- uses: stored_history, new_days_only
SELECT * FROM stored_history
UNION ALL
SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude)
FROM new_days_only
