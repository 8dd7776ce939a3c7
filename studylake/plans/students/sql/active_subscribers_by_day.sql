WITH covered AS (
    SELECT DISTINCT student_id, payment_date::DATE + later::INTEGER AS calendar_date
    FROM subscriptions, range(CASE lower(trim(plan_type, ' '))
        WHEN 'monthly' THEN 30 WHEN 'semester' THEN 182 WHEN 'yearly' THEN 365 ELSE 0 END) t(later)
    WHERE student_id IS NOT NULL AND payment_date IS NOT NULL
),
compared AS (
    SELECT coalesce(today.calendar_date, eve.calendar_date + 1) AS calendar_date,
           today.student_id IS NOT NULL AS is_covered, eve.student_id IS NOT NULL AS was_covered
    FROM covered today FULL JOIN covered eve
        ON today.student_id = eve.student_id AND today.calendar_date = eve.calendar_date + 1
)
SELECT midnight::DATE AS calendar_date, count(*) FILTER (is_covered) AS subscribers,
       count(*) FILTER (NOT was_covered) AS started, count(*) FILTER (NOT is_covered) AS lapsed
FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-03-03', INTERVAL 1 DAY) t(midnight)
LEFT JOIN compared ON compared.calendar_date = midnight::DATE
GROUP BY midnight
