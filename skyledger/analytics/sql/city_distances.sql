-- uses: located_cities
-- The great-circle distance between every two cities with usable coordinates.
SELECT a.city AS city_a, b.city AS city_b,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
FROM located_cities AS a JOIN located_cities AS b ON a.city <> b.city
