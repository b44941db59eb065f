WITH {{clickstream}},
local_times AS (
    SELECT timezone(zone.name, timezone('UTC', event_timestamp)) AS local_time
    FROM purchases JOIN current_geo USING (click_id) LEFT JOIN pg_timezone_names() zone ON zone.name = geo_timezone
)
SELECT CAST(isodow(local_time) AS INTEGER) AS local_weekday, CAST(hour(local_time) AS INTEGER) AS local_hour,
       count(*) AS purchase_cnt
FROM local_times
GROUP BY ALL
