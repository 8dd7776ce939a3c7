SELECT line_id, event_uuid AS uuid, nth,
       CASE WHEN json_type(record, 'clv_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(record ->> 'clv_total' AS DOUBLE) END AS clv_total,
       device_new, time_text AS "at", record ->> 'os_ver' AS os_ver,
       CASE WHEN json_type(record, 'score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(record ->> 'score' AS DOUBLE) END AS score
FROM delivered_clicks
