WITH {{clickstream}}
SELECT browser_name, device_type,
       CAST(row_number() OVER (PARTITION BY browser_name, device_type ORDER BY count(*) DESC, page_url_path) AS INTEGER)
           AS page_rank,
       page_url_path, count(*) AS user_buy_cnt
FROM purchases JOIN current_device USING (click_id)
GROUP BY browser_name, device_type, page_url_path
QUALIFY page_rank <= 10
