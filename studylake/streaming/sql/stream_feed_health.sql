SELECT feed, received_at::DATE AS received_date, count(*) AS line_count,
       count(*) FILTER (record IS NULL) AS broken,
       count(*) FILTER (record IS NOT NULL AND own_time IS NULL) AS undated,
       count(*) FILTER (own_time < received_at - INTERVAL 1 HOUR) AS late,
       count(*) FILTER (own_time > received_at + INTERVAL 1 HOUR) AS early,
       count(*) FILTER (hours_off <= 1) AS on_time
FROM stream_records
WHERE feed <> 'clicks'
GROUP BY ALL
