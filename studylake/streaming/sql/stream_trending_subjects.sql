SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY followers DESC, subject_id)::INTEGER
           AS ranking,
       subject_id, followers
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, followed_at) - to_hours(6 * back) AS window_start,
           subject_id, count(DISTINCT student_id) AS followers
    FROM follow_records, range(4) t(back)
    WHERE student_id IS NOT NULL AND subject_id IS NOT NULL AND hours_off <= 1
    GROUP BY ALL
)
QUALIFY ranking <= 5
