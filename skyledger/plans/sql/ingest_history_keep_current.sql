-- uses: ingest_history
SELECT * FROM ingest_history
UNION ALL
SELECT *
FROM stored_history SEMI JOIN winning_loads USING (city_slug) ANTI JOIN loaded_history USING (city_slug, obs_date)
WHERE source = 'openweather' AND obs_date IS NOT NULL
