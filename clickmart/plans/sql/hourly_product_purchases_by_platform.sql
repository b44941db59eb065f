WITH {{clickstream}}
SELECT dt_hour, replace(page_url_path, '/product_', '') AS product, browser_name, device_type, count(*) AS purchase_cnt
FROM purchases JOIN current_device USING (click_id)
GROUP BY dt_hour, page_url_path, browser_name, device_type
