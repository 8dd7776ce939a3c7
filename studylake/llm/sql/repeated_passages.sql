WITH
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER run AS passage
    FROM placed
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, place <= n_words - 19 AND row_number() OVER copies > 1 AS is_repeat
    FROM passages
    WINDOW copies AS (PARTITION BY passage ORDER BY doc_id, place)
),
marked AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER covering AS is_removed
    FROM judged
    WINDOW covering AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
