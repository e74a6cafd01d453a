-- uses: checked_archive, checked_current, winning_loads, loaded_history, ingest_history, first_readings
WITH requests AS (
    SELECT 'history' AS stage, city, request_id, fetched_at, feed, reason FROM checked_archive
    UNION ALL
    SELECT 'current', city, request_id, fetched_at, 'current', reason FROM checked_current
), calls AS (
    SELECT stage, lower(replace(city, ' ', '_')) AS city_slug, count(*) AS requests, count(reason) AS rejected,
           max({'at': fetched_at, 'id': request_id, 'feed': feed, 'reason': reason}) FILTER (reason NOTNULL) AS failure
    FROM requests
    GROUP BY ALL
), written AS (
    SELECT 'history' AS stage, city_slug, count(*) AS days FROM loaded_history GROUP BY city_slug
    UNION ALL
    SELECT 'current', city_slug, count(*)
    FROM first_readings ANTI JOIN ingest_history USING (city_slug, obs_date)
    GROUP BY city_slug
)
SELECT stage, city_slug,
       CASE WHEN stage = 'history' THEN if(city_slug IN (SELECT city_slug FROM winning_loads), 'replaced', 'failed')
            WHEN days > 0 THEN 'added' WHEN requests > rejected THEN 'present' ELSE 'failed' END AS outcome,
       requests, rejected, coalesce(days, 0) AS rows_written, failure.feed AS last_feed, failure.reason AS last_reason
FROM calls LEFT JOIN written USING (stage, city_slug)
