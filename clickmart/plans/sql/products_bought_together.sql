WITH {{clickstream}},
baskets AS (
    SELECT click_id, page_url_path, count(*) OVER (PARTITION BY page_url_path) AS basket_cnt
    FROM purchases
    GROUP BY click_id, page_url_path
)
SELECT a.page_url_path AS path_a, b.page_url_path AS path_b, count(*) AS pair_cnt,
       a.basket_cnt AS a_cnt, b.basket_cnt AS b_cnt,
       count(*) * (SELECT count(DISTINCT click_id) FROM baskets) / (a.basket_cnt * b.basket_cnt) AS lift
FROM baskets a JOIN baskets b ON a.click_id = b.click_id AND a.page_url_path < b.page_url_path
GROUP BY path_a, path_b, a_cnt, b_cnt
HAVING count(*) >= 2
