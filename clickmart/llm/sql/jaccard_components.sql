WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({{folded_text}}, '[^\x20\x09-\x0D]+') AS words,
        min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS representative_id
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i + 1:i + 4], ' ') FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, representative_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, representative_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
