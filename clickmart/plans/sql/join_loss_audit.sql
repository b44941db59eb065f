WITH {{clickstream}}
SELECT CAST(event_timestamp AS DATE) AS event_date,
       browser.event_id IS NOT NULL AS has_browser, page.event_id IS NOT NULL AS has_location,
       device.click_id IS NOT NULL AS has_device, geo.click_id IS NOT NULL AS has_geo,
       count(*) AS event_cnt, count(*) FILTER (page_url_path = '/confirmation') AS confirm_cnt
FROM current_browser browser
FULL JOIN current_location page ON page.event_id = browser.event_id
LEFT JOIN current_device device ON device.click_id = browser.click_id
LEFT JOIN current_geo geo ON geo.click_id = browser.click_id
GROUP BY ALL
