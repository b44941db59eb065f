WITH {{clickstream}}
SELECT event_id, click_id, event_timestamp, dt_hour, browser_name, page_url_path
FROM views
