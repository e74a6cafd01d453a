-- uses: city_days
SELECT city_slug, year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, avg(temp) AS temp
FROM city_days
GROUP BY ALL
HAVING count(temp) >= 20
