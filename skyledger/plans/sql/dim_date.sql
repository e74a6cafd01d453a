-- uses: named_history
SELECT obs_date, row_number() OVER (ORDER BY obs_date) AS date_id,
       year(obs_date)::INTEGER AS year, month(obs_date)::INTEGER AS month, day(obs_date)::INTEGER AS day
FROM (SELECT DISTINCT obs_date FROM named_history)
