WITH {{clickstream}},
{{keyed_rows}},
runs AS (SELECT unnest(['browser_events', 'location_events', 'device_events', 'geo_events']) AS feed, * FROM load_runs)
SELECT runs.feed, runs.load_id, date_trunc('second', loaded_at) AS insert_time,
       count(*) FILTER (stored.load_id = runs.load_id) AS appended_cnt,
       count(record_key) AS history_row_cnt, count(DISTINCT record_key) AS history_key_cnt
FROM runs
LEFT JOIN (FROM keyed_rows SEMI JOIN load_runs USING (load_id)) stored
    ON stored.feed = runs.feed AND stored.load_id <= runs.load_id
GROUP BY ALL
