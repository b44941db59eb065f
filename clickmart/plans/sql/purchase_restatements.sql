WITH {{clickstream}},
latest AS (SELECT max(load_id) FROM (SELECT load_id FROM browser_rows UNION SELECT load_id FROM location_rows)),
old_views AS (
    FROM (SELECT DISTINCT ON (event_id) * FROM browser_rows WHERE load_id < (FROM latest) ORDER BY load_id DESC, row_seq DESC)
    JOIN (SELECT DISTINCT ON (event_id) event_id, page_url_path FROM location_rows WHERE load_id < (FROM latest)
          ORDER BY load_id DESC, row_seq DESC) USING (event_id)
),
both_states AS (
    SELECT false AS is_new, date_trunc('hour', product.event_timestamp) AS dt_hour, product.page_url_path
    FROM old_views product JOIN old_views confirmation USING (click_id)
    WHERE starts_with(product.page_url_path, '/product') AND confirmation.page_url_path = '/confirmation'
    UNION ALL
    SELECT true, dt_hour, page_url_path FROM purchases
)
SELECT dt_hour, page_url_path, count(*) FILTER (NOT is_new) AS old_cnt, count(*) FILTER (is_new) AS new_cnt,
       new_cnt - old_cnt AS delta
FROM both_states
GROUP BY dt_hour, page_url_path
HAVING new_cnt <> old_cnt
