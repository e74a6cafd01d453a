-- uses: named_history
SELECT *, row_number() OVER (ORDER BY city, latitude, longitude) AS city_id
FROM (SELECT DISTINCT city, latitude, longitude FROM named_history)
