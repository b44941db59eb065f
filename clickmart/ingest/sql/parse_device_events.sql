WITH {{checked_lines}}
SELECT object_key, member_no, line_no,
       coalesce(lower(fields ->> 'click_id'), '00000000-0000-0000-0000-000000000000') AS click_id,
       coalesce(fields ->> 'os', '') AS os,
       coalesce(fields ->> 'os_name', '') AS os_name,
       coalesce(fields ->> 'os_timezone', '') AS os_timezone,
       coalesce(fields ->> 'device_type', '') AS device_type,
       coalesce((fields ->> 'device_is_mobile') IN ('true', '1'), false) AS device_is_mobile,
       coalesce(fields ->> 'user_custom_id', '') AS user_custom_id,
       coalesce(lower(fields ->> 'user_domain_id'), '00000000-0000-0000-0000-000000000000') AS user_domain_id
FROM checked_lines
WHERE string_split(object_key, '/')[-1] = 'device_events.jsonl.zip' AND NOT is_rejected
