-- uses: city_days
WITH entries AS (
    SELECT city_slug, obs_date, kind, value, CASE kind WHEN 'high' THEN value ELSE -value END AS extremity
    FROM city_days UNPIVOT (value FOR kind IN (high, low))
), records AS (
    SELECT *
    FROM entries
    WINDOW earlier AS (PARTITION BY city_slug, kind, month(obs_date) ORDER BY obs_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 60 AND extremity > max(extremity) OVER earlier
)
SELECT r.city_slug, r.obs_date, r.kind, r.value, e.value AS old_record, e.obs_date AS old_record_date
FROM records AS r
JOIN entries AS e ON r.city_slug = e.city_slug AND r.kind = e.kind
                 AND month(r.obs_date) = month(e.obs_date) AND e.obs_date < r.obs_date
QUALIFY row_number() OVER (PARTITION BY r.city_slug, r.obs_date, r.kind ORDER BY e.extremity DESC, e.obs_date) = 1
