WITH signups AS (
    SELECT student_id, registered_date, lower(trim(signup_source, ' ')) AS source
    FROM students
    WHERE student_id IS NOT NULL AND registered_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY registered_date, source NULLS LAST) = 1
),
waits AS (
    SELECT *, (SELECT min(epoch_us(payment_date) - epoch_us(registered_date)) / 86400e6
               FROM subscriptions p
               WHERE p.student_id = s.student_id AND payment_date >= registered_date) AS wait_days
    FROM signups s
)
SELECT date_trunc('month', registered_date)::DATE AS signup_month, source AS signup_source,
       count(*) AS students, count(wait_days) AS converted,
       count(*) FILTER (wait_days <= 30) AS converted_30d, median(wait_days) AS median_days
FROM waits
GROUP BY ALL
