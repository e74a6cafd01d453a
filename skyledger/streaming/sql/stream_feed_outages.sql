-- uses: checked_current
WITH failed AS (
    SELECT city, fetched_at,
           fetched_at - lag(fetched_at) OVER (PARTITION BY city ORDER BY fetched_at) > INTERVAL 30 MINUTE AS opens
    FROM checked_current
    WHERE reason IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY fetched_at) AS outage FROM failed
)
SELECT city, min(fetched_at) AS start_at, max(fetched_at) AS end_at, count(*) AS failures
FROM numbered
GROUP BY city, outage
HAVING count(*) >= 2
