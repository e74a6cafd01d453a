-- uses: located_cities, city_distances, city_days
WITH places AS (
    SELECT lower(replace(city, ' ', '_')) AS city_slug, arg_min(city, (latitude, longitude)) AS city
    FROM located_cities
    GROUP BY 1
), days AS (
    SELECT city_slug, obs_date, temp FROM city_days WHERE temp NOTNULL
), donors AS (
    SELECT a.city_slug, b.city_slug AS donor, avg(own.temp - theirs.temp) AS shift
    FROM city_distances
    JOIN places AS a ON a.city = city_a
    JOIN places AS b ON b.city = city_b
    JOIN days AS own ON own.city_slug = a.city_slug
    JOIN days AS theirs ON theirs.city_slug = b.city_slug AND theirs.obs_date = own.obs_date
    WHERE distance_km <= 50
    GROUP BY ALL
    HAVING count(*) >= 30
), offers AS (
    SELECT donors.city_slug, obs_date, temp + shift AS temp FROM donors JOIN days ON days.city_slug = donor
)
SELECT city_slug, obs_date, count(*) AS donors, median(temp) AS estimate
FROM offers ANTI JOIN days USING (city_slug, obs_date)
GROUP BY ALL
