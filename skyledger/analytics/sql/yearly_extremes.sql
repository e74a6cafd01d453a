-- uses: city_days
WITH totals AS (
    SELECT *, CASE WHEN count(rain) OVER five_days = 5 THEN sum(rain) OVER five_days END AS rain_5d
    FROM city_days
    WINDOW five_days AS (PARTITION BY city_slug ORDER BY obs_date RANGE INTERVAL 4 DAY PRECEDING)
)
SELECT city_slug, year(obs_date)::INTEGER AS year, count(*) AS days,
       count(*) FILTER (low < 0) AS frost_days, count(*) FILTER (high > 25) AS summer_days,
       count(*) FILTER (low > 20) AS tropical_nights, count(*) FILTER (rain >= 10) AS heavy_rain_days,
       max(rain) AS max_rain_1d, max(rain_5d) AS max_rain_5d
FROM totals
GROUP BY ALL
