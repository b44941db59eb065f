WITH {{hits}},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM hits
)
SELECT window_start, browser_name, count(DISTINCT event_id) AS event_cnt, count(DISTINCT click_id) AS click_cnt
FROM windowed
GROUP BY ALL
