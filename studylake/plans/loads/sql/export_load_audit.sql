SELECT source_table, dataset, export_date,
       count(*) AS line_count,
       count(*) FILTER (is_bad) AS bad_lines,
       sum(if(is_bad, 0, len(elements)))::BIGINT AS record_count,
       NOT bool_or(is_bad) AS accepted,
       NOT bool_or(is_bad) AND max(next_date) IS NULL AS is_current
FROM export_lines LEFT JOIN accepted_exports USING (source_table, dataset, export_date)
GROUP BY source_table, dataset, export_date
