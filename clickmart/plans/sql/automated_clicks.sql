WITH {{clickstream}},
spans AS (
    SELECT click_id,
           count(*) OVER (PARTITION BY click_id ORDER BY epoch_us(event_timestamp)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS span_cnt
    FROM timed_views
)
SELECT click_id, peak_cnt, count(*) AS view_cnt,
       count(*) FILTER (is_product) * count(*) FILTER (is_confirmation) AS purchase_cnt
FROM views JOIN (SELECT click_id, max(span_cnt) AS peak_cnt FROM spans GROUP BY ALL) USING (click_id)
WHERE peak_cnt >= 20
GROUP BY ALL
