WITH {{clickstream}}
SELECT dt_hour, {{funnel_counts}}
FROM views
GROUP BY ALL
