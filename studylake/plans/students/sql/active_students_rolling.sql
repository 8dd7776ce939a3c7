SELECT midnight::DATE AS activity_date,
       count(DISTINCT student_id) FILTER (active_date = midnight::DATE) AS active_1d,
       count(DISTINCT student_id) FILTER (active_date > midnight::DATE - 7) AS active_7d,
       count(DISTINCT student_id) AS active_28d,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM generate_series(TIMESTAMP '2023-12-25', TIMESTAMP '2024-03-10', INTERVAL 1 DAY) t(midnight)
LEFT JOIN (SELECT student_id, started_at::DATE AS active_date FROM session_records)
    ON active_date BETWEEN midnight::DATE - 27 AND midnight::DATE
GROUP BY midnight
