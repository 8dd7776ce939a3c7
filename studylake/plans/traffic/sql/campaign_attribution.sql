SELECT p.student_id, payment_date, event_at AS contact_at,
       marketing_source, marketing_medium, marketing_campaign
FROM subscriptions p
LEFT JOIN (SELECT * FROM student_clicks WHERE marketing_source IS NOT NULL) c
    ON c.student_id = p.student_id
   AND event_at BETWEEN payment_date - INTERVAL 168 HOUR AND payment_date
WHERE p.student_id IS NOT NULL AND payment_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY p.student_id, payment_date
    ORDER BY event_at DESC, marketing_source, marketing_medium NULLS LAST,
             marketing_campaign NULLS LAST) = 1
