-- uses: checked_archive
-- One row per array element of each accepted archive request.
SELECT request_id, load_id, city, latitude, longitude, feed,
       unnest(generate_series(1, json_array_length(times)::BIGINT)) AS element,
       strptime(unnest(json_extract_string(times, '$[*]')), ['%Y-%m-%d', '%Y-%m-%dT%H:%M']) AS obs_ts,
       unnest(series[1]::DOUBLE[]) AS first_value,
       unnest(series[2]::DOUBLE[]) AS second_value,
       unnest(series[3]::DOUBLE[]) AS third_value
FROM checked_archive
WHERE reason IS NULL
