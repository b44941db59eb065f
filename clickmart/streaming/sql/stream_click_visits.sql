WITH {{hits}},
instants AS (
    SELECT click_id, event_timestamp, count(DISTINCT event_id) AS hit_cnt,
           lag(event_timestamp) OVER (PARTITION BY click_id ORDER BY event_timestamp) AS previous
    FROM hits
    GROUP BY click_id, event_timestamp
),
numbered AS (
    SELECT *, count(*) FILTER (event_timestamp > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY click_id ORDER BY event_timestamp) AS visit_no
    FROM instants
)
SELECT click_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       CAST(sum(hit_cnt) AS BIGINT) AS hit_cnt
FROM numbered
GROUP BY click_id, visit_no
