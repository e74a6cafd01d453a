-- uses: located_cities
WITH spelled AS (
    SELECT *, lower(replace(city, ' ', '_')) AS city_slug, 'meteo_' || city_slug || '.csv' AS file_name,
           replace(replace(replace(file_name, 'meteo_', ''), '.csv', ''), '_', ' ') AS stem
    FROM cities
), titled AS (
    SELECT *, array_to_string([CASE WHEN regexp_matches(stem[i - 1], '\pL') THEN lower(stem[i])
                                    ELSE upper(stem[i]) END
                               FOR i IN generate_series(1, length(stem))], '') AS star_name
    FROM spelled
)
SELECT city, city_slug, file_name, star_name, star_name <> city AS renamed,
       count(*) OVER (PARTITION BY city_slug) AS names_on_file,
       city IN (SELECT city FROM located_cities) AS coordinates_ok,
       city_slug IN (SELECT city_slug FROM city_history) AS has_history
FROM titled
