-- uses: facts
WITH listed AS (
    SELECT city_slug, [temp_min, temp_max, temp_mean, precipitation, humidity, pressure, wind_speed] AS v,
           ['temp_min', 'temp_max', 'temp_mean', 'precipitation', 'humidity', 'pressure', 'wind_speed'] AS label
    FROM facts
)
SELECT city_slug, label[a] AS measure_a, label[b] AS measure_b, count(*) AS facts,
       CASE WHEN min(v[a]) < max(v[a]) AND min(v[b]) < max(v[b]) THEN corr(v[a], v[b]) END AS correlation
FROM listed, range(1, 8) AS firsts (a) JOIN range(1, 8) AS seconds (b) ON a < b
GROUP BY ALL
