-- uses: hourly_to_daily
SELECT * FROM hourly_to_daily
