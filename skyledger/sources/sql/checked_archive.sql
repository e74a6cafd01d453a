-- Each archive request once, with its time array, its three measure arrays and the reason to reject it.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM archive_responses
), members AS (
    SELECT *,
           CASE feed WHEN 'daily' THEN document -> '$.daily.time'
                     WHEN 'hourly' THEN document -> '$.hourly.time' END AS times,
           CASE feed WHEN 'daily' THEN json_extract(document, ['$.daily.temperature_2m_min',
                                           '$.daily.temperature_2m_max', '$.daily.precipitation_sum'])
                     ELSE json_extract(document, ['$.hourly.relative_humidity_2m',
                                           '$.hourly.pressure_msl', '$.hourly.windspeed_10m']) END AS series,
           '\d{4}-\d\d-\d\d' || if(feed = 'daily', '', 'T\d\d:\d\d') AS time_pattern
    FROM documents
)
SELECT * EXCLUDE (body, document),
       CASE WHEN error IS NOT NULL OR status IS NULL THEN 'transport'
            WHEN status >= 400 THEN 'http'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN json_type(times) IS DISTINCT FROM 'ARRAY'
                 OR (feed = 'hourly' AND list_count(series) < 3) THEN 'missing_key'
            WHEN list_bool_or([json_type(s) <> 'ARRAY' OR json_array_length(s) <> json_array_length(times)
                               FOR s IN series]) THEN 'length'
            WHEN list_bool_or([try_strptime(t, ['%Y-%m-%d', '%Y-%m-%dT%H:%M']) IS NULL
                               OR NOT regexp_full_match(t, time_pattern)
                               FOR t IN json_extract_string(times, '$[*]')]) THEN 'time'
            WHEN list_bool_or([list_has_any(json_type(s, '$[*]'), ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
                               FOR s IN series]) THEN 'value'
       END AS reason
FROM members
