-- uses: stored_history
WITH places AS (
    SELECT city_slug, obs_date, latitude, longitude
    FROM stored_history
    WHERE obs_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_slug, obs_date ORDER BY latitude, longitude) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY city_slug ORDER BY obs_date)
              - row_number() OVER (PARTITION BY city_slug, latitude, longitude ORDER BY obs_date) AS run
    FROM places
)
SELECT city_slug, min(obs_date) AS valid_from,
       lead(min(obs_date)) OVER (PARTITION BY city_slug ORDER BY min(obs_date)) AS valid_to,
       latitude, longitude, count(*) AS days
FROM runs
GROUP BY city_slug, latitude, longitude, run
