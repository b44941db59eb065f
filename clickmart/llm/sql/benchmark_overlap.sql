WITH docs AS (
    SELECT doc_id, regexp_extract_all({{folded_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({{folded_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0
), passages AS (
    SELECT doc_id, unnest([{'start': i, 'passage': words[i + 1:i + width]} FOR i IN range(len(words) - width + 1)], max_depth := 2)
    FROM docs, (SELECT DISTINCT width FROM windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word_no FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
