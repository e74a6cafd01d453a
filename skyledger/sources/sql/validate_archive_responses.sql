-- uses: checked_archive
SELECT request_id, load_id, city, feed, reason IS NULL AS accepted, reason FROM checked_archive
