WITH {{clickstream}}
SELECT page_url_path, browser_name, device_type, count(*) AS user_buy_cnt
FROM purchases JOIN current_device USING (click_id) SEMI JOIN ({{top_purchase_pages}}) USING (page_url_path)
GROUP BY ALL
