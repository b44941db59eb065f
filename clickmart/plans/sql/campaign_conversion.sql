WITH {{clickstream}}
SELECT utm_source, utm_medium, utm_campaign, count(*) AS click_cnt, count(*) FILTER (view_cnt = 1) AS bounce_cnt,
       count(*) FILTER (converted) AS converted_cnt, converted_cnt / click_cnt AS conversion_rate
FROM clicks
GROUP BY utm_source, utm_medium, utm_campaign
