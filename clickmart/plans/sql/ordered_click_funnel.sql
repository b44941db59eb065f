WITH {{clickstream}},
trails AS (
    SELECT min(event_date) AS start_date,
           string_agg(CASE WHEN is_product THEN 'p' WHEN page_url_path = '/cart' THEN 'c'
                           WHEN page_url_path = '/payment' THEN 'y' WHEN is_confirmation THEN 'o' ELSE '-' END,
                      '' ORDER BY step) AS trail
    FROM timed_views
    GROUP BY click_id
)
SELECT start_date, count(*) AS click_cnt,
       count(*) FILTER (trail LIKE '%p%') AS product_cnt,
       count(*) FILTER (trail LIKE '%p%c%') AS cart_cnt,
       count(*) FILTER (trail LIKE '%p%c%y%') AS payment_cnt,
       count(*) FILTER (trail LIKE '%p%c%y%o%') AS confirm_cnt
FROM trails
GROUP BY ALL
