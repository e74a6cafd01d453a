-- uses: facts
WITH binned AS (
    SELECT city_slug, measure,
           CASE measure WHEN 'temp_mean' THEN 2 WHEN 'precipitation' THEN 1 ELSE 5 END AS width,
           floor(value / width) * width AS bin_start
    FROM facts UNPIVOT (value FOR measure IN (temp_mean, precipitation, humidity, pressure, wind_speed))
)
SELECT city_slug, measure, bin_start, count(*) AS facts,
       count(*) / sum(count(*)) OVER (PARTITION BY city_slug, measure) AS share
FROM binned
GROUP BY city_slug, measure, bin_start
