WITH {{clickstream}},
user_clicks AS (
    SELECT user_custom_id, click_id, started_at, utm_source, converted,
           row_number() OVER (PARTITION BY user_custom_id ORDER BY started_at, click_id) AS place
    FROM clicks JOIN known_users USING (click_id)
),
touches AS (
    SELECT touch.utm_source,
           touch.place = min(touch.place) OVER (PARTITION BY conversion.click_id) AS is_first,
           touch.place = conversion.place AS is_last,
           1 / count(*) OVER (PARTITION BY conversion.click_id) AS credit
    FROM user_clicks conversion JOIN user_clicks touch USING (user_custom_id)
    WHERE conversion.converted AND touch.place <= conversion.place
      AND touch.started_at >= conversion.started_at - INTERVAL 30 DAY
)
SELECT utm_source, count(*) FILTER (is_first) AS first_touch_cnt, count(*) FILTER (is_last) AS last_touch_cnt,
       fsum(credit) AS linear_credit
FROM touches
GROUP BY ALL
