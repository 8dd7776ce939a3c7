-- Named inputs for the DuckDB statements that stand beside the queries.
WITH
stream_objects AS NOT MATERIALIZED (
    SELECT feed, line_id, received_at, payload, record, record ->> time_key AS time_text,
           regexp_full_match(payload, '[[:space:]]*') AS is_blank
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                       THEN TRY_CAST(payload AS JSON) END AS record
        FROM (
            SELECT 'clicks' AS feed, 'at' AS time_key, line_id, received_at, payload
            FROM event_lines
            UNION ALL
            SELECT 'sessions', 'SessionStartTime', line_id, received_at, payload FROM session_lines
            UNION ALL
            SELECT 'follows', 'FollowDate', line_id, received_at, payload FROM follow_lines
        )
    )
),
stream_records AS NOT MATERIALIZED (
    SELECT *, abs(epoch_us(own_time) - epoch_us(received_at)) / 3600e6 AS hours_off
    FROM (
        SELECT *, CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = time_text AND isfinite(parsed)
                       THEN parsed END AS own_time
        FROM (SELECT *, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS parsed FROM stream_objects)
    )
),
delivered_clicks AS (
    SELECT line_id, received_at, payload, record, time_text, own_time AS event_at,
           record ->> 'uuid' AS event_uuid,
           record ->> 'studentId_clientType' AS user_key,
           record ->> 'Page Category' AS page_category,
           CASE WHEN json_type(record, 'nth') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(record ->> 'nth' AS INTEGER) END AS nth,
           CASE WHEN json_type(record, 'clv_total') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(record ->> 'clv_total' AS INTEGER) END AS clv_total,
           CASE WHEN json_type(record, 'device_new') = 'BOOLEAN'
                THEN (record ->> 'device_new') = 'true' END AS device_new
    FROM stream_records
    WHERE feed = 'clicks' AND NOT is_blank
),
session_records AS (
    SELECT line_id, received_at, time_text, hours_off, own_time AS started_at,
           record ->> 'StudentId' AS student_id, record ->> 'StudentClient' AS client
    FROM stream_records
    WHERE feed = 'sessions'
),
follow_records AS (
    SELECT line_id, received_at, hours_off, own_time AS followed_at,
           record ->> 'StudentId' AS student_id,
           CASE WHEN json_type(record, 'SubjectId') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(record ->> 'SubjectId' AS INTEGER) END AS subject_id
    FROM stream_records
    WHERE feed = 'follows'
),
export_arrays AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'ARRAY'
                   THEN json_extract(TRY_CAST(payload AS JSON), '$[*]') END AS elements
    FROM (
        SELECT 'catalog_export' AS source_table, * FROM catalog_export
        UNION ALL
        SELECT 'account_export', * FROM account_export
    )
),
export_elements AS (
    SELECT source_table, dataset, export_date, line_id, unnest(elements) AS record
    FROM export_arrays
),
export_lines AS (
    SELECT a.*, elements IS NULL OR EXISTS (
        SELECT 1 FROM export_elements e
        WHERE e.source_table = a.source_table AND e.line_id = a.line_id
          AND (json_type(record) IS DISTINCT FROM 'OBJECT'
               OR (e.source_table = 'catalog_export' AND json_type(record, 'Id') <> 'NULL'
                   AND (json_type(record, 'Id') NOT IN ('BIGINT', 'UBIGINT')
                        OR TRY_CAST(record ->> 'Id' AS INTEGER) IS NULL)))
    ) AS is_bad
    FROM export_arrays a
),
accepted_exports AS (
    SELECT source_table, dataset, export_date,
           lead(export_date) OVER (PARTITION BY source_table, dataset ORDER BY export_date)
               AS next_date
    FROM export_lines
    GROUP BY source_table, dataset, export_date
    HAVING NOT bool_or(is_bad)
),
current_records AS (
    SELECT dataset, record,
           CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = time_text AND isfinite(parsed)
                THEN parsed END AS own_time
    FROM (
        SELECT dataset, record,
               record ->> if(dataset = 'students', 'RegisteredDate', 'PaymentDate') AS time_text,
               try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS parsed
        FROM export_elements JOIN accepted_exports USING (source_table, dataset, export_date)
        WHERE next_date IS NULL
    )
),
exported_students AS (
    SELECT record ->> 'Id' AS student_id, own_time AS registered_date,
           record ->> 'State' AS state_name, record ->> 'City' AS city_name,
           record ->> 'UniversityId' AS university_id, record ->> 'CourseId' AS course_id,
           record ->> 'SignupSource' AS signup_source
    FROM current_records
    WHERE dataset = 'students'
),
student_clicks AS NOT MATERIALIZED (
    SELECT *, CASE WHEN user_key IS NOT NULL THEN split_part(user_key, '@', 1) END AS student_id
    FROM page_events
),
numbered_students AS (
    SELECT *,
           CASE WHEN regexp_full_match(course_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(course_id AS BIGINT) END AS course_number,
           CASE WHEN regexp_full_match(university_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(university_id AS BIGINT) END AS university_number
    FROM students
),
user_features AS (
    SELECT user_key,
           count(*) FILTER (page_category = 'disciplina') AS disciplina,
           count(*) FILTER (page_category = 'arquivo') AS arquivo,
           count(*) AS count_all_access
    FROM page_events
    WHERE user_key IS NOT NULL
    GROUP BY user_key
),
stored_tiers (tier, prediction, center, fewest, most) AS (
    VALUES ('Absent', NULL, NULL, 0, 0),
           ('Infrequent', 0, 4, 1, 10),
           ('Moderated', 1, 16, 11, 27),
           ('Frequent', 2, 38, 28, 53),
           ('Outlier', NULL, NULL, 54, 9223372036854775807)
),
tiered_users AS (
    SELECT user_key, split_part(user_key, '@', 1) AS student_id, count_all_access,
           tier, prediction, center
    FROM user_features JOIN stored_tiers ON count_all_access BETWEEN fewest AND most
)
