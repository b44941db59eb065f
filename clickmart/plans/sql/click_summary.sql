WITH {{clickstream}}
SELECT click_id, user_custom_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       arg_min(page_url_path, step) AS landing_path, arg_max(page_url_path, step) AS exit_path,
       arg_min(utm_source, step) AS utm_source, count(*) AS view_cnt,
       count(DISTINCT page_url_path) FILTER (is_product) AS product_cnt, count(*) FILTER (is_confirmation) AS confirm_cnt
FROM timed_views LEFT JOIN current_device USING (click_id)
GROUP BY click_id, user_custom_id
