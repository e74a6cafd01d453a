-- uses: complete_loads
-- Per slug, the complete load that was fetched last.
SELECT * FROM complete_loads
QUALIFY row_number() OVER (PARTITION BY city_slug ORDER BY fetched_at DESC, load_id DESC) = 1
