SELECT line_id, file_name,
       CASE WHEN record IS NULL THEN 'malformed'
            WHEN (nth IS NULL AND json_type(record, 'nth') <> 'NULL')
              OR (clv_total IS NULL AND json_type(record, 'clv_total') <> 'NULL')
              OR (device_new IS NULL AND json_type(record, 'device_new') <> 'NULL') THEN 'mistyped'
            WHEN time_text IS NULL THEN 'missing_time'
            WHEN event_at IS NULL THEN 'bad_time' END AS reason,
       event_lines.payload
FROM delivered_clicks JOIN event_lines USING (line_id)
WHERE reason IS NOT NULL
