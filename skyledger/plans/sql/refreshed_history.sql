-- uses: ingest_history, first_readings
-- The store after the archive stage and then the current stage.
SELECT * FROM ingest_history
UNION ALL
SELECT * FROM first_readings ANTI JOIN ingest_history USING (city_slug, obs_date)
