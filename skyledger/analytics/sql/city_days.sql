-- uses: stored_history
-- One row per city and date, from any source, with missing values left out.
SELECT city_slug, obs_date, min(temp_min) AS low, max(temp_max) AS high, max(precipitation) AS rain,
       (min(temp_min) + max(temp_max)) / 2 AS temp, avg(humidity) AS humidity
FROM stored_history
WHERE obs_date IS NOT NULL
GROUP BY ALL
