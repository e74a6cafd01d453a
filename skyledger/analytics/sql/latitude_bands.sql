SELECT lower(replace(city, ' ', '_')) AS city_slug, (floor(min(latitude) / 10) * 10)::INTEGER AS band
FROM cities
WHERE abs(latitude) <= 90 AND NOT isnan(latitude)
GROUP BY ALL
