-- uses: decode_current, city_days
WITH records AS (
    SELECT city_slug, month(obs_date) AS month, kind,
           CASE kind WHEN 'high' THEN max(value) ELSE min(value) END AS record
    FROM city_days UNPIVOT (value FOR kind IN (high, low))
    GROUP BY city_slug, month, kind
    HAVING count(*) >= 10
), readings AS (
    SELECT request_id, city_slug, fetched_at, month(obs_date) AS month, temp_max AS high, temp_min AS low
    FROM decode_current
)
SELECT request_id, kind, city_slug, fetched_at, value, record
FROM (FROM readings UNPIVOT (value FOR kind IN (high, low))) JOIN records USING (city_slug, month, kind)
WHERE CASE kind WHEN 'high' THEN value > record ELSE value < record END
