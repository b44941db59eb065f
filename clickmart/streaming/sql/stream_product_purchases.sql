WITH {{clickstream}}
SELECT page_url_path, count(*) AS purchase_cnt, count(DISTINCT click_id) AS click_cnt
FROM purchases
GROUP BY ALL
