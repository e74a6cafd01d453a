-- uses: city_distances
WITH RECURSIVE reachable AS (
    SELECT city, city AS other FROM located_cities
    UNION
    SELECT city, city_b FROM reachable JOIN city_distances ON other = city_a AND distance_km <= 20
)
SELECT city, min(other) AS area, count(*) AS area_size FROM reachable GROUP BY city
