-- uses: refreshed_history
WITH city_history AS (SELECT * FROM refreshed_history)
SELECT * FROM (${fact_weather})
