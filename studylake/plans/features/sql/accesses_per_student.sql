SELECT student_id, sum(n)::BIGINT AS accesses, count(*) AS clients,
       first(client ORDER BY n DESC, client) AS main_client, max(n) AS main_client_accesses
FROM (
    SELECT student_id, regexp_extract(user_key, '(?s)@(.*)', 1) AS client, count(*) AS n
    FROM student_clicks WHERE user_key IS NOT NULL GROUP BY ALL
)
GROUP BY student_id
