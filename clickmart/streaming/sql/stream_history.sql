WITH {{clickstream}},
{{keyed_rows}}
SELECT feed, load_id, row_cnt, key_cnt, coalesce(current_cnt, 0) AS current_cnt
FROM (SELECT feed, load_id, count(*) AS row_cnt, count(DISTINCT record_key) AS key_cnt FROM keyed_rows GROUP BY ALL)
LEFT JOIN (SELECT feed, load_id, count(*) AS current_cnt FROM current_keys GROUP BY ALL) USING (feed, load_id)
