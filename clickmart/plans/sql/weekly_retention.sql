WITH {{clickstream}},
visits AS (
    SELECT user_custom_id, is_confirmation, CAST(date_trunc('week', event_timestamp) AS DATE) AS week,
           min(CAST(date_trunc('week', event_timestamp) AS DATE)) OVER (PARTITION BY user_custom_id) AS cohort_week
    FROM timed_views JOIN known_users USING (click_id)
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_custom_id) AS size FROM visits GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, count(DISTINCT user_custom_id) AS user_cnt,
       count(DISTINCT user_custom_id) FILTER (is_confirmation) AS buyer_cnt, user_cnt / size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, size
