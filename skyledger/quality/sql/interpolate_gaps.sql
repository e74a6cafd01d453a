-- uses: stored_history
WITH known AS (
    SELECT city_slug, measure, obs_date, avg(value) AS value
    FROM stored_history UNPIVOT (value FOR measure IN (temp_min, temp_max, humidity, pressure, wind_speed))
    WHERE obs_date IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, lead(obs_date) OVER series - obs_date AS span, lead(value) OVER series AS next_value
    FROM known
    WINDOW series AS (PARTITION BY city_slug, measure ORDER BY obs_date)
)
SELECT city_slug, measure, obs_date + step::INTEGER AS obs_date,
       value + (next_value - value) * step / span AS value, (span - 1)::INTEGER AS gap_days
FROM spans JOIN range(1, 8) AS steps (step) ON step < span
WHERE span <= 8
