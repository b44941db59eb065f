WITH {{clickstream}}
SELECT click_id, os, os_name, os_timezone, device_type, device_is_mobile, user_custom_id, user_domain_id,
       load_id, row_seq, first_load_id
FROM current_device JOIN (SELECT click_id, min(load_id) AS first_load_id FROM device_rows GROUP BY ALL) USING (click_id)
