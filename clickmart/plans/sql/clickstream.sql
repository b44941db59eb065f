-- Common table expressions: rows with defaults filled, current rows, views, purchases and clicks.
browser_rows AS (
    SELECT coalesce(lower(COLUMNS('^(event_id|click_id)$')), '00000000-0000-0000-0000-000000000000'),
           coalesce(event_timestamp, TIMESTAMP '1970-01-01') AS event_timestamp,
           coalesce(COLUMNS('^(event_type|browser_.*)$'), ''),
           load_id, row_seq
    FROM browser_events
),
location_rows AS (
    SELECT coalesce(lower(event_id), '00000000-0000-0000-0000-000000000000') AS event_id,
           coalesce(COLUMNS('^(page|referer|utm)_'), ''),
           load_id, row_seq
    FROM location_events
),
device_rows AS (
    SELECT coalesce(lower(COLUMNS('^(click_id|user_domain_id)$')), '00000000-0000-0000-0000-000000000000'),
           coalesce(COLUMNS('^(os.*|device_type|user_custom_id)$'), ''),
           coalesce(device_is_mobile, false) AS device_is_mobile,
           load_id, row_seq
    FROM device_events
),
geo_rows AS (
    SELECT coalesce(lower(click_id), '00000000-0000-0000-0000-000000000000') AS click_id,
           coalesce(COLUMNS('^(geo_.*|ip_address)$'), ''),
           load_id, row_seq
    FROM geo_events
),
current_browser AS (
    FROM browser_rows QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC, row_seq DESC) = 1
),
current_location AS (
    FROM location_rows QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC, row_seq DESC) = 1
),
current_device AS (
    FROM device_rows QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY load_id DESC, row_seq DESC) = 1
),
current_geo AS (
    FROM geo_rows QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY load_id DESC, row_seq DESC) = 1
),
known_users AS (
    SELECT click_id, user_custom_id FROM current_device WHERE user_custom_id <> ''
),
views AS (
    SELECT * EXCLUDE (load_id, row_seq),
           date_trunc('hour', event_timestamp) AS dt_hour,
           CAST(event_timestamp AS DATE) AS event_date,
           starts_with(page_url_path, '/product') AS is_product,
           page_url_path = '/confirmation' AS is_confirmation
    FROM current_browser JOIN current_location USING (event_id)
),
purchases AS (
    SELECT product.*
    FROM views product JOIN views confirmation USING (click_id)
    WHERE product.is_product AND confirmation.is_confirmation
),
timed_views AS (
    SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY event_timestamp, event_id) AS step
    FROM views
    WHERE event_timestamp > TIMESTAMP '1970-01-01'
),
clicks AS (
    SELECT *, event_timestamp AS started_at, confirmed_at IS NOT NULL AS converted
    FROM timed_views
    JOIN (
        SELECT click_id, count(*) AS view_cnt, min(event_timestamp) FILTER (is_confirmation) AS confirmed_at
        FROM timed_views
        GROUP BY click_id
    ) USING (click_id)
    WHERE step = 1
)
