-- uses: decode_current, newest_days
WITH snapshots AS (
    SELECT * FROM decode_current
    QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY fetched_at, request_id) = 1
), differences AS (
    SELECT city, s.temp_min - a.temp_min AS temp_min, s.temp_max - a.temp_max AS temp_max,
           s.precipitation - a.precipitation AS precipitation
    FROM snapshots AS s JOIN newest_days AS a USING (city, obs_date)
)
SELECT city, measure, count(*) AS pairs, avg(difference) AS bias, avg(abs(difference)) AS mean_abs_error
FROM differences UNPIVOT (difference FOR measure IN (temp_min, temp_max, precipitation))
GROUP BY ALL
