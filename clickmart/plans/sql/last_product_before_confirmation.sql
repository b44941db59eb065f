WITH {{clickstream}}
SELECT confirmation.event_id, confirmation.click_id, confirmation.event_timestamp AS confirmed_at,
       product.event_id AS product_event_id, product.page_url_path,
       (epoch_us(confirmation.event_timestamp) - epoch_us(product.event_timestamp)) // 1000000 AS gap_seconds
FROM (FROM timed_views WHERE is_confirmation) confirmation
ASOF LEFT JOIN (FROM timed_views WHERE is_product) product
    ON confirmation.click_id = product.click_id AND confirmation.step > product.step
