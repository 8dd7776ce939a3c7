WITH declared AS (
    SELECT feed, kind, unnest(names) AS field FROM (VALUES
        ('clicks', 'string', [
            'Last Accessed Url', 'Page Category', 'Page Category 1', 'Page Category 2',
            'Page Category 3', 'Page Name', 'browser', 'carrier', 'city_name', 'country',
            'custom_1', 'custom_2', 'custom_3', 'custom_4', 'first-accessed-page', 'install_uuid',
            'language', 'library_ver', 'marketing_campaign', 'marketing_medium',
            'marketing_source', 'model', 'name', 'os_ver', 'platform', 'region', 'session_uuid',
            'studentId_clientType', 'type', 'user_type', 'uuid']),  -- the tracker's JSON keys
        ('clicks', 'integer', ['clv_total', 'nth']),
        ('clicks', 'boolean', ['device_new']),
        ('clicks', 'timestamp', ['at']),
        ('sessions', 'string', ['StudentId', 'StudentClient']),
        ('sessions', 'timestamp', ['SessionStartTime']),
        ('follows', 'string', ['StudentId']),
        ('follows', 'integer', ['SubjectId']),
        ('follows', 'timestamp', ['FollowDate'])
    ) AS kinds (feed, kind, names)
), cells AS (
    SELECT feed, received_at::DATE AS received_date, field,
           coalesce(json_type(record, '/' || field), 'NULL') AS found,
           CASE kind WHEN 'string' THEN found IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                     WHEN 'boolean' THEN found = 'BOOLEAN'
                     WHEN 'timestamp' THEN own_time IS NOT NULL
                     ELSE found IN ('BIGINT', 'UBIGINT')
                          AND TRY_CAST(record ->> ('/' || field) AS INTEGER) IS NOT NULL END AS fits
    FROM stream_records JOIN declared USING (feed)
    WHERE record IS NOT NULL
), days AS (
    SELECT feed, received_date, field, count(*) AS records,
           count(*) FILTER (found = 'NULL') AS missing,
           count(*) FILTER (found <> 'NULL' AND NOT fits) AS mistyped,
           count(*) FILTER (fits) AS sound
    FROM cells GROUP BY ALL
)
SELECT *, sum(sound) OVER week / sum(records) OVER week AS usual_share,
       coalesce(50 * abs(sound * sum(records) OVER week - records * sum(sound) OVER week)
                > records * sum(records) OVER week, false) AS drifted
FROM days
WINDOW week AS (
    PARTITION BY feed, field ORDER BY received_date - DATE '1970-01-01'
    RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING
)
