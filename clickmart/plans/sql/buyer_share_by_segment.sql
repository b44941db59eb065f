WITH {{clickstream}},
segments AS (
    SELECT user_custom_id,
           unnest(['utm_source', 'browser_name', 'device_type', 'geo_region_name']) AS dimension,
           unnest([utm_source, browser_name, device_type, coalesce(geo_region_name, '')]) AS segment
    FROM purchases JOIN current_device USING (click_id) LEFT JOIN current_geo USING (click_id)
),
counts AS (
    SELECT dimension, segment, count(DISTINCT user_custom_id) AS buyer_cnt,
           (SELECT count(DISTINCT user_custom_id) FROM segments) AS buyer_total_cnt
    FROM segments
    GROUP BY dimension, segment
)
SELECT *, buyer_cnt / buyer_total_cnt AS share
FROM counts
