WITH {{clickstream}},
moves AS (
    SELECT page_url_path AS from_path, lead(page_url_path) OVER (PARTITION BY click_id ORDER BY step) AS to_path
    FROM timed_views
)
SELECT from_path, to_path, count(*) AS move_cnt, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM moves
GROUP BY from_path, to_path
