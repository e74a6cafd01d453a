-- uses: city_days
-- The twelve monthly mean temperatures of each city that has them all.
SELECT city_slug, list(temp ORDER BY month) AS profile
FROM (SELECT city_slug, month(obs_date) AS month, avg(temp) AS temp FROM city_days GROUP BY ALL)
GROUP BY city_slug
HAVING count(temp) = 12
