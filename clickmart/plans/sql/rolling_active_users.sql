WITH {{clickstream}},
active AS (
    SELECT DISTINCT user_custom_id, CAST(event_timestamp AS DATE) AS day
    FROM current_browser JOIN known_users USING (click_id)
    WHERE event_timestamp > TIMESTAMP '1970-01-01'
)
SELECT event_date,
       count(DISTINCT user_custom_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_custom_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_custom_id) AS users_28d
FROM (SELECT DISTINCT day AS event_date FROM active) JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY ALL
