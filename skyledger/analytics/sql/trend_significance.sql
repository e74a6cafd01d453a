-- uses: covered_months
WITH changes AS (
    SELECT a.city_slug, b.year - a.year AS apart,
           CASE WHEN abs(b.temp - a.temp) <= 1e-9 THEN 0 ELSE b.temp - a.temp END AS change
    FROM covered_months AS a
    JOIN covered_months AS b ON a.city_slug = b.city_slug AND a.month = b.month AND a.year < b.year
), variances AS (
    SELECT city_slug, sum(n * (n - 1) * (2 * n + 5) / 18) AS variance
    FROM (SELECT city_slug, month, count(*) AS n FROM covered_months GROUP BY ALL)
    GROUP BY ALL
)
SELECT city_slug, count(*) AS pairs, median(change / apart) AS slope, sum(sign(change))::BIGINT AS score,
       (score - sign(score)) / sqrt(variance) AS z_score
FROM changes JOIN variances USING (city_slug)
GROUP BY city_slug, variance
