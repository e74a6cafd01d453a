WITH versions AS (
    SELECT city, obs_ts, fetched_at, load_id, measure, if(isnan(value), NULL, value) AS later
    FROM (SELECT DISTINCT * FROM hourly_readings)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (humidity, pressure, wind_speed))
), paired AS (
    SELECT *, lag(later) OVER loads AS earlier
    FROM versions
    WINDOW loads AS (PARTITION BY city, obs_ts, measure ORDER BY fetched_at, load_id)
    QUALIFY row_number() OVER loads > 1
)
SELECT city, measure, count(*) AS pairs, count(*) FILTER (earlier <> later) AS changed,
       count(*) FILTER (earlier IS NULL AND later IS NOT NULL) AS gained,
       count(*) FILTER (earlier IS NOT NULL AND later IS NULL) AS lost,
       avg(abs(later - earlier)) FILTER (earlier <> later) AS mean_change,
       max(abs(later - earlier)) FILTER (earlier <> later) AS max_change
FROM paired
GROUP BY ALL
