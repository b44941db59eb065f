WITH {{clickstream}},
states AS (
    SELECT DISTINCT ON (click_id, load_id) *, CAST(loaded_at AS DATE) AS dt_from,
           struct_pack(os, os_name, os_timezone, device_type, device_is_mobile, user_custom_id, user_domain_id) AS state
    FROM device_rows JOIN load_runs USING (load_id)
    ORDER BY row_seq DESC
),
versions AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY click_id ORDER BY load_id))
SELECT click_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, state.*, load_id, dt_from,
       lead(dt_from, 1, DATE '2077-01-01') OVER in_order AS dt_to, lead(0, 1, 1) OVER in_order AS is_active
FROM versions
WINDOW in_order AS (PARTITION BY click_id ORDER BY load_id)
