WITH {{checked_lines}}
SELECT object_key, member_no, line_no,
       coalesce(lower(fields ->> 'event_id'), '00000000-0000-0000-0000-000000000000') AS event_id,
       coalesce(fields ->> 'page_url', '') AS page_url,
       coalesce(fields ->> 'page_url_path', '') AS page_url_path,
       coalesce(fields ->> 'referer_url', '') AS referer_url,
       coalesce(fields ->> 'referer_medium', '') AS referer_medium,
       coalesce(fields ->> 'utm_medium', '') AS utm_medium,
       coalesce(fields ->> 'utm_source', '') AS utm_source,
       coalesce(fields ->> 'utm_content', '') AS utm_content,
       coalesce(fields ->> 'utm_campaign', '') AS utm_campaign
FROM checked_lines
WHERE string_split(object_key, '/')[-1] = 'location_events.jsonl.zip' AND NOT is_rejected
