WITH {{clickstream}}
SELECT page_url_path,
       count(*) AS purchase_cnt,
       count(device.click_id) AS with_device_cnt,
       count(*) FILTER (device.click_id IS NOT NULL AND geo.click_id IS NOT NULL) AS with_geo_cnt,
       count(DISTINCT event_id) AS view_cnt,
       count(DISTINCT purchases.click_id) AS click_cnt,
       count(DISTINCT user_custom_id) AS buyer_cnt
FROM purchases
LEFT JOIN current_device device ON device.click_id = purchases.click_id
LEFT JOIN current_geo geo ON geo.click_id = purchases.click_id
GROUP BY ALL
