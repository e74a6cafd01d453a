-- uses: stored_history
-- The dated rows, with the name that their slug gives, filled coordinates and the id of a known source.
WITH stems AS (
    SELECT DISTINCT city_slug, replace(replace(replace(city_slug, 'meteo_', ''), '.csv', ''), '_', ' ') AS stem
    FROM stored_history
), titles AS (
    SELECT city_slug,
           array_to_string([CASE WHEN regexp_matches(stem[i - 1], '\pL') THEN lower(stem[i])
                                 ELSE upper(stem[i]) END
                            FOR i IN generate_series(1, length(stem))], '') AS title
    FROM stems
)
SELECT * EXCLUDE (title)
         REPLACE (title AS city, coalesce(latitude, 0) + 0.0 AS latitude, coalesce(longitude, 0) + 0.0 AS longitude),
       CASE source WHEN 'open-meteo' THEN 1 WHEN 'openweather' THEN 2 END::BIGINT AS source_id
FROM stored_history JOIN titles USING (city_slug)
WHERE obs_date IS NOT NULL
