-- uses: facts
WITH dates AS (
    SELECT city_slug, obs_date, avg(temp_mean) AS temp FROM facts GROUP BY ALL
), changes AS (
    SELECT a.city_slug, count(b.temp) AS day_pairs, avg(abs(b.temp - a.temp)) AS mean_change
    FROM dates AS a LEFT JOIN dates AS b ON a.city_slug = b.city_slug AND b.obs_date = a.obs_date + 1
    GROUP BY ALL
)
SELECT *, CASE WHEN day_pairs > 0 THEN rank() OVER (ORDER BY round(mean_change, 6)) END AS stability_rank
FROM changes
