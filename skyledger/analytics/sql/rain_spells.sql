-- uses: city_days
WITH kinds AS (
    SELECT city_slug, obs_date, CASE WHEN rain > 0.005 THEN 'wet' ELSE 'dry' END AS kind,
           obs_date - (row_number() OVER (PARTITION BY city_slug, kind ORDER BY obs_date))::INTEGER AS run
    FROM city_days
    WHERE rain IS NOT NULL
), runs AS (
    SELECT city_slug, kind, min(obs_date) AS start_date, count(*) AS days FROM kinds GROUP BY city_slug, kind, run
)
SELECT city_slug, kind, count(*) AS spells, avg(days) AS mean_days, max(days) AS longest_days,
       first(start_date ORDER BY days DESC, start_date) AS longest_start
FROM runs
GROUP BY ALL
