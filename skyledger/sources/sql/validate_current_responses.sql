-- uses: checked_current
SELECT request_id, city, reason IS NULL AS accepted, reason,
       regexp_replace(error, '(appid=)[^&[:space:]]*', '\1***', 'gi') AS message
FROM checked_current
