-- uses: city_days
SELECT city_slug, month(obs_date)::INTEGER AS month, count(*) AS days, count(DISTINCT year(obs_date)) AS years,
       avg(temp) AS mean_temp, avg(low) AS mean_low, avg(high) AS mean_high,
       quantile_cont(temp, 0.1) AS p10, quantile_cont(temp, 0.9) AS p90
FROM city_days
WHERE temp IS NOT NULL
GROUP BY ALL
