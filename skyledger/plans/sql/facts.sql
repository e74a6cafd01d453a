-- uses: named_history
-- The usable rows with their measures filled, taken to two decimals and derived.
WITH filled AS (
    SELECT city_slug, obs_date, city, latitude, longitude, source, source_id,
           round_even(coalesce(COLUMNS(['temp_min', 'temp_max', 'precipitation', 'humidity', 'pressure',
                                        'wind_speed']), 0) * 100, 0) / 100 + 0.0 AS "\0"
    FROM named_history
    WHERE source_id IS NOT NULL
)
SELECT *, round_even((temp_min + temp_max) / 2 * 100, 0) / 100 + 0.0 AS temp_mean,
       (precipitation > 0)::INTEGER AS rainy_day
FROM filled
