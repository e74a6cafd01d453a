-- uses: checked_archive, checked_current
WITH calls AS (
    SELECT feed, fetched_at, city, reason, copies
    FROM checked_archive
    JOIN (SELECT request_id, count(*) AS copies FROM archive_responses GROUP BY ALL) USING (request_id)
    UNION ALL
    SELECT 'current', fetched_at, city, reason, copies
    FROM checked_current
    JOIN (SELECT request_id, count(*) AS copies FROM current_responses GROUP BY ALL) USING (request_id)
)
SELECT feed, fetched_at::DATE AS fetch_date, sum(copies)::BIGINT AS deliveries, count(*) AS requests,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'transport') AS transport_errors,
       count(*) FILTER (reason = 'http') AS http_errors,
       count(*) FILTER (reason NOT IN ('transport', 'http')) AS bad_bodies,
       count(DISTINCT city) AS cities_asked,
       count(DISTINCT city) - count(DISTINCT city) FILTER (reason IS NULL) AS cities_unserved
FROM calls
GROUP BY ALL
