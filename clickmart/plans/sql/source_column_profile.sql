WITH cells AS (
    SELECT 'browser_events' AS feed, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM browser_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'location_events', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM location_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'device_events', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM device_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'geo_events', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM geo_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY feed, column_name, value) AS same_cnt FROM cells),
declared AS (
    SELECT table_name AS feed, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('browser_events', 'location_events', 'device_events', 'geo_events')
      AND column_name NOT IN ('load_id', 'row_seq')
)
SELECT feed, column_name, count(same_cnt) AS row_cnt, count(same_cnt) - count(value) AS null_cnt,
       count(*) FILTER (value = '') AS empty_cnt, count(DISTINCT value) AS distinct_cnt,
       coalesce(max(same_cnt), 0) AS top_cnt, max(length(value)) FILTER (is_text) AS max_length
FROM declared LEFT JOIN counted USING (feed, column_name)
GROUP BY ALL
