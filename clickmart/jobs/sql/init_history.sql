SELECT feed, load_id, insert_time, history_row_cnt AS row_cnt, history_key_cnt AS key_cnt
FROM ({{append_history}})
WHERE load_id = (SELECT min(load_id) FROM load_runs)
