SELECT own_time AS PaymentDate, record ->> 'StudentId' AS StudentId,
       record ->> 'PlanType' AS PlanType
FROM current_records
WHERE dataset = 'subscriptions'
