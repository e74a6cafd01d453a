-- uses: decode_current
WITH newest AS (
    SELECT * FROM decode_current
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT city, last_polled_at, request_id, fetched_at, temp_min, temp_max, precipitation, humidity, pressure,
       wind_speed, fetched_at IS NULL OR fetched_at < last_polled_at AS stale
FROM (SELECT city, max(fetched_at) AS last_polled_at FROM current_responses GROUP BY city)
LEFT JOIN newest USING (city)
