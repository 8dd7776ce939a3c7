SELECT date_trunc('month', payment_date)::DATE AS payment_month, plan_type, count(*) AS payments,
       count(DISTINCT student_id) AS payers, count(*) FILTER (place = 1) AS new_payers
FROM (
    SELECT *, rank() OVER (PARTITION BY student_id ORDER BY payment_date) AS place
    FROM (SELECT DISTINCT student_id, payment_date, lower(trim(plan_type, ' ')) AS plan_type
          FROM subscriptions WHERE student_id IS NOT NULL AND payment_date IS NOT NULL)
)
GROUP BY ALL
