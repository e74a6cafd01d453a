-- uses: facts
SELECT city_slug, count(*) AS facts, avg(temp_mean) AS mean_temp, max(temp_max) AS highest_temp,
       rank() OVER (ORDER BY round(avg(temp_mean), 6) DESC) AS heat_rank
FROM facts
GROUP BY city_slug
