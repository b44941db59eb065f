-- The lines that are not blank, each with its JSON object, the reason why it is bad, and the fate of its member.
objects AS (
    SELECT *, replace(string_split(object_key, '/')[-1], '.jsonl.zip', '') AS feed,
           CASE WHEN regexp_matches(line, '^[ \t\r\n]*\{') THEN TRY_CAST(line AS JSON) END AS fields
    FROM export_lines
    WHERE regexp_matches(line, '[^ \t\r]')
),
timed_objects AS (
    SELECT *, (fields ->> 'event_timestamp') AS time_text,
           CASE WHEN regexp_full_match(time_text, '[0-9]{1,10}')
                THEN TIMESTAMP '1970-01-01' + to_seconds(TRY_CAST(time_text AS BIGINT))
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                THEN TRY_CAST(left(time_text, 19) AS TIMESTAMP) END AS parsed_time
    FROM objects
),
reasons AS (
    SELECT *,
           CASE feed WHEN 'browser_events' THEN [fields ->> 'event_id', fields ->> 'click_id']
                     WHEN 'location_events' THEN [fields ->> 'event_id']
                     WHEN 'device_events' THEN [fields ->> 'click_id', fields ->> 'user_domain_id']
                     WHEN 'geo_events' THEN [fields ->> 'click_id'] END AS uuids,
           CASE WHEN uuids IS NULL THEN 'unknown_feed'
                WHEN fields IS NULL THEN 'not_object'
                WHEN len([id FOR id IN uuids
                          IF NOT regexp_full_match(id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')]) > 0 THEN 'bad_uuid'
                WHEN feed = 'browser_events' AND time_text IS NOT NULL AND parsed_time IS NULL THEN 'bad_timestamp'
                WHEN feed = 'device_events' AND (fields ->> 'device_is_mobile') NOT IN ('true', 'false', '1', '0')
                THEN 'bad_boolean' END AS reason
    FROM timed_objects
),
checked_lines AS (
    SELECT *, count(reason) OVER (PARTITION BY object_key, member_no) > 0 AS is_rejected FROM reasons
)
