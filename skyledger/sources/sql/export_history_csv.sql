-- uses: stored_history
SELECT 'meteo_' || city_slug || '.csv' AS file_name,
       * EXCLUDE (city_slug) REPLACE (nullif(city, '') AS city, nullif(source, '') AS source)
FROM stored_history
