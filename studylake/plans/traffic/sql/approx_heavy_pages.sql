SELECT page_name, count(*) AS accesses, (sum(count(*)) OVER ())::BIGINT AS total_accesses
FROM page_events
WHERE page_name IS NOT NULL
GROUP BY page_name
QUALIFY accesses * 1000 >= total_accesses
