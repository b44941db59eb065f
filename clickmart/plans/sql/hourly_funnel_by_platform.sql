WITH {{clickstream}}
SELECT dt_hour, browser_name, device_type, {{funnel_counts}}
FROM views JOIN current_device USING (click_id)
GROUP BY ALL
