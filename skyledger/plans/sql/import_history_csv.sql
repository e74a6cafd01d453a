-- uses: history_file_rows
SELECT * EXCLUDE (header) FROM history_file_rows
