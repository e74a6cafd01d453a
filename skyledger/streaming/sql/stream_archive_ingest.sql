-- uses: ingest_history
SELECT * FROM ingest_history
