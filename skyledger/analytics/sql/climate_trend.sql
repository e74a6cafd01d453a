-- uses: facts
WITH spans AS (
    SELECT city_slug, min(obs_date) AS earliest, max(obs_date) AS latest FROM facts GROUP BY ALL
), years AS (
    SELECT city_slug, year(obs_date) AS year, avg(temp_mean) AS temp FROM facts GROUP BY ALL
)
SELECT spans.city_slug, count(temp) AS years, CASE WHEN count(temp) > 1 THEN regr_slope(temp, year) END AS slope
FROM spans
LEFT JOIN years ON spans.city_slug = years.city_slug
               AND earliest <= make_date(year, 1, 1) AND latest >= make_date(year, 12, 31)
GROUP BY ALL
