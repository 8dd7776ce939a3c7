SELECT run_start::DATE AS run_date, user_key,
       count(*) FILTER (page_category = 'disciplina') AS disciplina,
       count(*) FILTER (page_category = 'arquivo') AS arquivo,
       count(*) AS count_all_access
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-04', INTERVAL 7 DAY) t(run_start)
JOIN page_events ON event_at < run_start
WHERE user_key IS NOT NULL
GROUP BY run_date, user_key
