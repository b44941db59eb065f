WITH {{clickstream}}
SELECT geo_region_name, device_type, os_name, os, page_url_path, count(*) AS user_buy_cnt
FROM purchases JOIN current_device USING (click_id) JOIN current_geo USING (click_id)
GROUP BY ALL
