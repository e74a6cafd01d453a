-- The readable lines of the history files as typed rows, with the header of their file.
WITH files AS (
    SELECT file_name, [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM history_files
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
), split AS (
    SELECT file_name,
           [[CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
             FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
            FOR line IN lines] AS lines
    FROM files
), data_lines AS (
    SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS cells FROM split
), bound AS (
    SELECT file_name, header, cells[list_position(header, 'time')] AS date_text,
           [if(isfinite(value), value, NULL) FOR value IN
               [try_cast(cells[list_position(header, name)] AS DOUBLE) FOR name IN
                   ['temperature_2m_min', 'temperature_2m_max', 'precipitation_sum', 'humidity', 'pressure',
                    'wind_speed', 'latitude', 'longitude']]] AS numbers,
           nullif(cells[list_position(header, 'ville')], '') AS city,
           nullif(cells[list_position(header, 'source')], '') AS source
    FROM data_lines
    WHERE len(cells) <= len(header)
)
SELECT file_name, try_cast(date_text AS DATE) AS obs_date, numbers[1] AS temp_min, numbers[2] AS temp_max,
       numbers[3] AS precipitation, numbers[4] AS humidity, numbers[5] AS pressure, numbers[6] AS wind_speed,
       city, source, numbers[7] AS latitude, numbers[8] AS longitude, header
FROM bound
WHERE regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND obs_date IS NOT NULL
