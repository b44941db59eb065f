WITH {{checked_lines}},
counted AS (FROM checked_lines WHERE uuids IS NOT NULL AND fields IS NOT NULL),
declared AS (
    SELECT table_name AS feed, column_name AS field
    FROM information_schema.columns
    WHERE column_name NOT IN ('load_id', 'row_seq')
),
names AS (
    SELECT feed, field, bool_or(in_schema) AS in_schema
    FROM (SELECT *, true AS in_schema FROM declared UNION ALL SELECT feed, unnest(json_keys(fields)), false FROM counted)
    GROUP BY ALL
),
cells AS (
    SELECT feed, field, in_schema, json_type(fields, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM names JOIN counted USING (feed)
)
SELECT feed, field, in_schema, count(*) FILTER (kind <> 'NULL') AS value_cnt, count(*) FILTER (kind = 'NULL') AS null_cnt,
       count(*) FILTER (kind IS NULL) AS missing_cnt
FROM cells
GROUP BY ALL
