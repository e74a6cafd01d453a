-- uses: winning_loads, loaded_history
WITH dates AS (
    SELECT city_slug, obs_date, bool_or(stored) AS stored, NOT bool_and(stored) AS loaded
    FROM (SELECT city_slug, obs_date, true AS stored FROM city_history WHERE obs_date IS NOT NULL
          UNION ALL
          SELECT city_slug, obs_date, false FROM loaded_history)
    GROUP BY city_slug, obs_date
)
SELECT city_slug, load_id,
       count(*) FILTER (stored AND loaded) AS days_replaced,
       count(*) FILTER (loaded AND NOT stored) AS days_gained,
       count(*) FILTER (stored AND NOT loaded) AS days_lost
FROM winning_loads LEFT JOIN dates USING (city_slug)
GROUP BY ALL
