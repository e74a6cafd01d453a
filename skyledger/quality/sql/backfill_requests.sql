WITH wanted AS (
    SELECT city, lower(replace(city, ' ', '_')) AS city_slug,
           unnest(generate_series(DATE '2020-01-01', DATE '2025-07-03', INTERVAL 1 DAY))::DATE AS obs_date
    FROM cities
), lacking AS (
    SELECT city, obs_date, obs_date - (row_number() OVER (PARTITION BY city ORDER BY obs_date))::INTEGER AS run
    FROM wanted ANTI JOIN (FROM city_history WHERE source = 'open-meteo') USING (city_slug, obs_date)
)
SELECT city, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INTEGER AS days
FROM lacking
GROUP BY city, run
