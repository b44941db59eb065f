WITH {{checked_lines}}
SELECT object_key, member_no, line_no,
       coalesce(lower(fields ->> 'event_id'), '00000000-0000-0000-0000-000000000000') AS event_id,
       coalesce(parsed_time, TIMESTAMP '1970-01-01') AS event_timestamp,
       coalesce(fields ->> 'event_type', '') AS event_type,
       coalesce(lower(fields ->> 'click_id'), '00000000-0000-0000-0000-000000000000') AS click_id,
       coalesce(fields ->> 'browser_name', '') AS browser_name,
       coalesce(fields ->> 'browser_user_agent', '') AS browser_user_agent,
       coalesce(fields ->> 'browser_language', '') AS browser_language
FROM checked_lines
WHERE string_split(object_key, '/')[-1] = 'browser_events.jsonl.zip' AND NOT is_rejected
