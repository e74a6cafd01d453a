-- uses: city_distances, city_days
SELECT city_a, city_b, distance_km, count(*) AS days, avg(a.temp - b.temp) AS mean_difference,
       CASE WHEN min(a.temp) < max(a.temp) AND min(b.temp) < max(b.temp)
            THEN corr(a.temp, b.temp) END AS correlation
FROM (SELECT * FROM city_distances WHERE city_a < city_b AND distance_km <= 50)
JOIN city_days AS a ON a.city_slug = lower(replace(city_a, ' ', '_'))
JOIN city_days AS b ON b.city_slug = lower(replace(city_b, ' ', '_')) AND a.obs_date = b.obs_date
WHERE a.city_slug <> b.city_slug AND a.temp IS NOT NULL AND b.temp IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 30
