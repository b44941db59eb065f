WITH {{clickstream}},
carts AS (
    SELECT click_id, user_custom_id, max(step) AS step, max(event_timestamp) AS cart_at
    FROM timed_views LEFT JOIN current_device USING (click_id)
    WHERE page_url_path = '/cart'
    GROUP BY click_id, user_custom_id
),
orders AS (FROM timed_views LEFT JOIN known_users USING (click_id) WHERE is_confirmation)
SELECT click_id, user_custom_id, cart_at,
       coalesce((SELECT list_sort(list(DISTINCT page_url_path)) FROM timed_views seen
                 WHERE seen.click_id = carts.click_id AND seen.step < carts.step AND is_product), []) AS products,
       (SELECT min(event_timestamp) FROM orders
        WHERE orders.user_custom_id = carts.user_custom_id AND orders.click_id <> carts.click_id
          AND event_timestamp > cart_at AND event_timestamp <= cart_at + INTERVAL 7 DAY) AS recovered_at
FROM carts
WHERE NOT EXISTS (FROM orders WHERE orders.click_id = carts.click_id AND orders.step > carts.step)
