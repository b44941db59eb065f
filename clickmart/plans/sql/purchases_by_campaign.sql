WITH {{clickstream}}
SELECT utm_source, utm_campaign, count(*) AS user_buy_cnt
FROM purchases JOIN current_device USING (click_id)
GROUP BY ALL
ORDER BY user_buy_cnt DESC
