WITH {{clickstream}},
places AS (
    SELECT click_id, TRY_CAST(geo_latitude AS DOUBLE) AS lat, TRY_CAST(geo_longitude AS DOUBLE) AS lon,
           regexp_full_match(geo_latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(lat) <= 90
           AND regexp_full_match(geo_longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(lon) <= 180 AS is_valid
    FROM current_geo
)
SELECT CASE WHEN is_valid THEN CAST(floor(lat) AS INTEGER) END AS lat_cell,
       CASE WHEN is_valid THEN CAST(floor(lon) AS INTEGER) END AS lon_cell,
       count(DISTINCT click_id) AS click_cnt, count(DISTINCT click_id) FILTER (is_confirmation) AS converted_cnt
FROM views JOIN places USING (click_id)
GROUP BY ALL
