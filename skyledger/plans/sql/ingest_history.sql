-- uses: loaded_history, stored_history
SELECT * FROM loaded_history
UNION ALL
SELECT * FROM stored_history ANTI JOIN winning_loads USING (city_slug)
