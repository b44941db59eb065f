WITH {{clickstream}}
SELECT DISTINCT ON (user_custom_id, page_url_path) user_custom_id, page_url_path, event_id, click_id, event_timestamp
FROM purchases JOIN current_device USING (click_id)
ORDER BY event_timestamp, event_id
