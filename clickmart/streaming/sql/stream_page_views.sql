WITH {{clickstream}}
SELECT event_id, click_id, event_timestamp, dt_hour, browser_name, page_url_path, utm_source, utm_campaign
FROM views
