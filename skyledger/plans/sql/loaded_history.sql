-- uses: load_days, winning_loads
-- The history rows of the winning loads.
SELECT * EXCLUDE (fetched_at, load_id, element) FROM load_days SEMI JOIN winning_loads USING (load_id)
