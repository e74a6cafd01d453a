-- uses: covered_months, latitude_bands
WITH anomalies AS (
    SELECT *, temp - avg(temp) OVER season AS anomaly
    FROM covered_months
    WINDOW season AS (PARTITION BY city_slug, month)
    QUALIFY count(*) OVER season >= 3
)
SELECT band, year, month, count(*) AS cities, avg(anomaly) AS mean_anomaly
FROM anomalies JOIN latitude_bands USING (city_slug)
GROUP BY ALL
