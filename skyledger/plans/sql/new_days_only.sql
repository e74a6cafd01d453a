-- uses: first_readings
SELECT * FROM first_readings ANTI JOIN city_history USING (city_slug, obs_date)
