WITH frequencies AS (
    SELECT column_name, cell, count(*) AS times
    FROM (SELECT COLUMNS(*)::VARCHAR FROM page_events)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       ((SELECT count(*) FROM page_events) - coalesce(sum(times), 0))::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(times), 0) AS top_count,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM (DESCRIBE page_events) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
