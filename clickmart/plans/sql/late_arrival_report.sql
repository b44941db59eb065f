WITH {{clickstream}},
arrivals AS (
    SELECT CAST(event_timestamp AS DATE) AS event_date, first_load AS load_id, count(*) AS event_cnt
    FROM current_browser JOIN (SELECT event_id, min(load_id) AS first_load FROM browser_rows GROUP BY ALL) USING (event_id)
    GROUP BY event_date, first_load
)
SELECT event_date, load_id, event_cnt, CAST(CAST(loaded_at AS DATE) - event_date AS INTEGER) AS delay_days,
       sum(event_cnt) OVER (PARTITION BY event_date ORDER BY load_id) / sum(event_cnt) OVER (PARTITION BY event_date)
           AS complete_share
FROM arrivals LEFT JOIN load_runs USING (load_id)
