-- uses: city_days
SELECT obs_date, (row_number() OVER (PARTITION BY obs_date ORDER BY high DESC, city_slug))::INTEGER AS place,
       city_slug, high, count(*) OVER (PARTITION BY obs_date) AS cities
FROM city_days
WHERE high IS NOT NULL
QUALIFY place <= 10
