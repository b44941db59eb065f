WITH {{checked_lines}}
SELECT object_key, member_no, line_no,
       coalesce(lower(fields ->> 'click_id'), '00000000-0000-0000-0000-000000000000') AS click_id,
       coalesce(fields ->> 'geo_latitude', '') AS geo_latitude,
       coalesce(fields ->> 'geo_longitude', '') AS geo_longitude,
       coalesce(fields ->> 'geo_country', '') AS geo_country,
       coalesce(fields ->> 'geo_timezone', '') AS geo_timezone,
       coalesce(fields ->> 'geo_region_name', '') AS geo_region_name,
       coalesce(fields ->> 'ip_address', '') AS ip_address
FROM checked_lines
WHERE string_split(object_key, '/')[-1] = 'geo_events.jsonl.zip' AND NOT is_rejected
