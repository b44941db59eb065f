WITH {{clickstream}},
{{keyed_rows}}
SELECT feed, record_key, load_id, CAST(loaded_at AS DATE) AS dt_from, DATE '2077-01-01' AS dt_to, 1 AS is_active
FROM current_keys LEFT JOIN load_runs USING (load_id)
