WITH {{clickstream}},
events AS (
    SELECT click_id, date_trunc('hour', event_timestamp) AS dt_hour
    FROM current_browser
    WHERE event_timestamp > TIMESTAMP '1970-01-01'
),
hours AS (
    SELECT day + to_hours(unnest(range(24))) AS dt_hour FROM (SELECT DISTINCT CAST(dt_hour AS DATE) AS day FROM events)
),
counts AS (SELECT dt_hour, count(DISTINCT click_id) AS click_cnt FROM hours LEFT JOIN events USING (dt_hour) GROUP BY ALL),
usuals AS (SELECT *, median(click_cnt) OVER (PARTITION BY hour(dt_hour)) AS usual FROM counts),
spreads AS (SELECT *, median(abs(click_cnt - usual)) OVER (PARTITION BY hour(dt_hour)) AS spread FROM usuals)
SELECT *, (click_cnt - usual) / greatest(spread, 1) AS score, abs(score) > 5 AS is_anomaly
FROM spreads
