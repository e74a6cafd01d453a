-- uses: city_days
WITH RECURSIVE passes AS (
    SELECT city_slug, month(obs_date)::INTEGER AS month, count(*) AS days, 0 AS rounds, list(temp) AS temps
    FROM city_days
    WHERE temp IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT city_slug, month, days, rounds + 1, [t FOR t IN temps IF abs(t - mean) <= 3 * sd + 1e-9] AS kept
    FROM (SELECT *, list_avg(temps) AS mean, coalesce(list_stddev_samp(temps), 0) AS sd FROM passes)
    WHERE len(kept) < len(temps)
)
SELECT city_slug, month, days, days - len(temps) AS removed, rounds,
       list_avg(temps) AS mean_temp, list_stddev_samp(temps) AS sd_temp
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY city_slug, month)
