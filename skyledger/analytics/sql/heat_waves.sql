-- uses: city_days
WITH thresholds AS (
    SELECT city_slug, list(high ORDER BY high)[(9 * count(high) + 9) // 10] AS threshold
    FROM city_days
    GROUP BY city_slug
), hot AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY city_slug ORDER BY obs_date))::INTEGER AS run
    FROM city_days JOIN thresholds USING (city_slug)
    WHERE high > threshold
)
SELECT city_slug, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS days,
       max(high) AS peak, threshold
FROM hot
GROUP BY city_slug, run, threshold
HAVING count(*) >= 3
