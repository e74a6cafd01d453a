-- uses: city_distances
SELECT city_a AS city,
       (row_number() OVER (PARTITION BY city_a ORDER BY round(distance_km, 6), city_b))::INTEGER AS place,
       city_b AS neighbour, distance_km
FROM city_distances
QUALIFY place <= 3
