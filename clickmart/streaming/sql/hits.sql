-- Every delivered browser row that has a time.
hits AS (
    SELECT coalesce(lower(COLUMNS('^(event_id|click_id)$')), '00000000-0000-0000-0000-000000000000'),
           event_timestamp, coalesce(browser_name, '') AS browser_name
    FROM browser_events
    WHERE event_timestamp IS NOT NULL
)
