WITH {{clickstream}}
SELECT dt_hour, page_url_path, {{funnel_counts}}
FROM views
GROUP BY ALL
