WITH {{clickstream}}
SELECT event_id, event_timestamp, event_type, click_id, browser_name, browser_user_agent, browser_language,
       page_url, page_url_path, referer_url, referer_medium, utm_medium, utm_source, utm_content, utm_campaign,
       os, os_name, os_timezone, device_type, device_is_mobile, user_custom_id, user_domain_id,
       geo_latitude, geo_longitude, geo_country, geo_timezone, geo_region_name, ip_address
FROM views LEFT JOIN current_device USING (click_id) LEFT JOIN current_geo USING (click_id)
