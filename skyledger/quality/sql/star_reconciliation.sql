-- uses: dim_city
WITH counted AS (
    SELECT city_slug, count(*) AS stored_rows, count(*) - count(obs_date) AS undated_rows,
           count(obs_date) FILTER (source IN ('open-meteo', 'openweather')) AS usable_rows,
           count(DISTINCT obs_date) FILTER (source IN ('open-meteo', 'openweather')) AS usable_dates
    FROM city_history
    GROUP BY city_slug
), all_dated AS (
    SELECT * REPLACE (DATE '2020-01-01' AS obs_date) FROM city_history
), titles AS (
    WITH city_history AS (SELECT * FROM all_dated)
    SELECT DISTINCT city_slug, city FROM (${named_history})
)
SELECT city_slug, stored_rows, undated_rows, stored_rows - undated_rows - usable_rows AS unknown_source_rows,
       usable_rows - usable_dates AS surplus_rows, coalesce(places, 0) AS city_rows,
       usable_rows * city_rows AS fact_rows
FROM counted
JOIN titles USING (city_slug)
LEFT JOIN (SELECT city, count(*) AS places FROM dim_city GROUP BY city) USING (city)
