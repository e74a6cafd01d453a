-- uses: decode_current, newest_hours
SELECT request_id, r.city, fetched_at, obs_ts, r.humidity - h.humidity AS humidity_diff,
       r.pressure - h.pressure AS pressure_diff, r.wind_speed * 3.6 - h.wind_speed AS wind_diff
FROM decode_current AS r
LEFT JOIN newest_hours AS h ON r.city = h.city AND obs_ts BETWEEN fetched_at - INTERVAL 3 HOUR AND fetched_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY obs_ts DESC) = 1
