-- uses: export_history_csv, import_history_csv
SELECT * FROM export_history_csv WHERE obs_date NOTNULL AND NOT contains(concat(city, source), chr(10))
UNION ALL
SELECT * FROM import_history_csv ANTI JOIN export_history_csv USING (file_name)
