WITH {{clickstream}}
SELECT event_id, click_id, event_timestamp, page_url_path, replace(page_url_path, '/product_', '') AS product,
       utm_source, utm_campaign, count(*) AS purchase_cnt
FROM purchases
GROUP BY ALL
