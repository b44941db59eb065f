WITH {{clickstream}}
SELECT dt_hour, replace(page_url_path, '/product_', '') AS product, count(*) AS purchase_cnt
FROM purchases
GROUP BY dt_hour, page_url_path
