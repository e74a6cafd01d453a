-- uses: climate_profiles
SELECT a.city_slug,
       (row_number() OVER (PARTITION BY a.city_slug
                           ORDER BY list_distance(a.profile, b.profile), b.city_slug))::INTEGER AS place,
       b.city_slug AS analog, list_distance(a.profile, b.profile) AS distance
FROM climate_profiles AS a JOIN climate_profiles AS b ON a.city_slug <> b.city_slug
QUALIFY place <= 5
