SELECT year(event_at) AS year, month(event_at) AS month, day(event_at) AS day,
       count(*) AS row_count, count(campaign) AS with_campaign, count(carrier) AS with_carrier,
       sum(amount) AS clv_sum
FROM (
    SELECT event_at, NULL AS campaign, carrier, clv_total::DOUBLE AS amount FROM page_events
    UNION ALL
    SELECT event_at, record ->> 'marketing_campaign', NULL,
           CASE WHEN json_type(record, 'clv_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(record ->> 'clv_total' AS DOUBLE) END
    FROM delivered_clicks
)
GROUP BY ALL
