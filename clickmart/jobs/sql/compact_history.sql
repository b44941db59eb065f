WITH {{clickstream}},
{{keyed_rows}}
SELECT feed, record_key, load_id, row_seq, row_cnt - 1 AS dropped_cnt
FROM current_keys
