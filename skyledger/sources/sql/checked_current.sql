-- Each poll once, with its parsed body and the reason to reject it.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM current_responses
), typed AS (
    SELECT *, json_type(document, ['$.main.temp_min', '$.main.temp_max', '$.main.humidity',
                                   '$.main.pressure', '$.wind.speed']) AS required
    FROM documents
)
SELECT *,
       CASE WHEN error IS NOT NULL OR status IS NULL THEN 'transport'
            WHEN status >= 400 THEN 'http'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN list_count(required) < 5 THEN 'missing_key'
            WHEN json_type(document, '$.rain') <> 'OBJECT' THEN 'rain'
            WHEN list_has_any(list_append(required, json_type(document, '$.rain.1h')),
                              ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) THEN 'value'
       END AS reason
FROM typed
