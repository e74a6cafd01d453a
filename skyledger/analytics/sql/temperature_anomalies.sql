-- uses: city_days
SELECT city_slug, obs_date, temp, avg(temp) OVER peers AS normal,
       CASE WHEN count(*) OVER peers >= 30 AND stddev_samp(temp) OVER peers >= 1e-9
            THEN (temp - normal) / stddev_samp(temp) OVER peers END AS z_score
FROM city_days
WHERE temp IS NOT NULL
WINDOW peers AS (PARTITION BY city_slug, month(obs_date))
