WITH declarations (feed, declared) AS (
    VALUES
    ('sessions', ['StudentId', 'SessionStartTime', 'StudentClient']),
    ('follows', ['StudentId', 'SubjectId', 'FollowDate']),
    ('clicks', [
        'Last Accessed Url', 'Page Category', 'Page Category 1', 'Page Category 2',
        'Page Category 3', 'Page Name', 'at', 'browser', 'carrier', 'city_name', 'clv_total',
        'country', 'custom_1', 'custom_2', 'custom_3', 'custom_4', 'device_new',
        'first-accessed-page', 'install_uuid', 'language', 'library_ver', 'marketing_campaign',
        'marketing_medium', 'marketing_source', 'model', 'name', 'nth', 'os_ver', 'platform',
        'region', 'session_uuid', 'studentId_clientType', 'type', 'user_type', 'uuid'
    ])
)
SELECT feed, json_key, count(*) AS line_count,
       min(received_at) AS first_received, max(received_at) AS last_received,
       [field FOR field IN declared IF lower(field) = lower(json_key)][1] AS resembles
FROM (SELECT feed, received_at, unnest(json_keys(record)) AS json_key FROM stream_objects)
JOIN declarations USING (feed)
WHERE NOT list_contains(declared, json_key)
GROUP BY feed, json_key, declared
