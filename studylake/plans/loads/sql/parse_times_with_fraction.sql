SELECT started_at, line_id, time_text, year(started_at)::INTEGER AS year,
       month(started_at)::INTEGER AS month, day(started_at)::INTEGER AS day
FROM (
    SELECT line_id, time_text,
           CASE WHEN regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN TRY_CAST(time_text AS TIMESTAMP) END AS started_at
    FROM session_records
)
