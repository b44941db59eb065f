WITH {{clickstream}}
SELECT click_id, count(*) AS confirm_cnt
FROM views
WHERE is_confirmation
GROUP BY ALL
