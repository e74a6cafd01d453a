-- uses: checked_archive
-- The loads with an accepted response for both feeds, and the highest such request of each.
WITH calls AS (
    SELECT * FROM checked_archive WHERE reason IS NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY load_id, feed)
)
SELECT lower(replace(d.city, ' ', '_')) AS city_slug, d.fetched_at, d.load_id,
       d.request_id AS daily, h.request_id AS hourly
FROM calls AS d JOIN calls AS h ON d.load_id = h.load_id AND d.feed = 'daily' AND h.feed = 'hourly'
