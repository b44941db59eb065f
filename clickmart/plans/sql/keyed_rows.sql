-- The rows of all four feeds, with their business columns as one text.
keyed_rows AS (
    SELECT 'browser_events' AS feed, event_id AS record_key, load_id, row_seq,
           CAST(row(*COLUMNS(* EXCLUDE (load_id, row_seq))) AS VARCHAR) AS state
    FROM browser_rows
    UNION ALL
    SELECT 'location_events', event_id, load_id, row_seq, CAST(row(*COLUMNS(* EXCLUDE (load_id, row_seq))) AS VARCHAR)
    FROM location_rows
    UNION ALL
    SELECT 'device_events', click_id, load_id, row_seq, CAST(row(*COLUMNS(* EXCLUDE (load_id, row_seq))) AS VARCHAR)
    FROM device_rows
    UNION ALL
    SELECT 'geo_events', click_id, load_id, row_seq, CAST(row(*COLUMNS(* EXCLUDE (load_id, row_seq))) AS VARCHAR)
    FROM geo_rows
),
current_keys AS (
    SELECT *, count(*) OVER (PARTITION BY feed, record_key) AS row_cnt
    FROM keyed_rows
    QUALIFY row_number() OVER (PARTITION BY feed, record_key ORDER BY load_id DESC, row_seq DESC) = 1
)
