WITH {{clickstream}},
visits AS (FROM views JOIN current_device USING (click_id)),
counts AS (
    SELECT utm_source, count(DISTINCT user_custom_id) AS user_cnt,
           (SELECT count(DISTINCT user_custom_id) FROM visits) AS user_total_cnt
    FROM visits
    GROUP BY utm_source
)
SELECT *, round_even(user_cnt / user_total_cnt * 1000, 0) / 1000 AS share
FROM counts
