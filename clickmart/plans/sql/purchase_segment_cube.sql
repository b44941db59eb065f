WITH {{clickstream}}
SELECT utm_source, browser_name, device_is_mobile, count(*) AS purchase_cnt, count(DISTINCT user_custom_id) AS buyer_cnt
FROM purchases JOIN current_device USING (click_id)
GROUP BY CUBE (utm_source, browser_name, device_is_mobile)
HAVING count(*) > 0
