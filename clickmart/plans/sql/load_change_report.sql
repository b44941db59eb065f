WITH {{clickstream}},
{{keyed_rows}},
states AS (SELECT feed, record_key, load_id, count(*) AS row_cnt, arg_max(state, row_seq) AS state FROM keyed_rows GROUP BY 1, 2, 3),
compared AS (SELECT *, lag(state) OVER (PARTITION BY feed, record_key ORDER BY load_id) AS previous FROM states)
SELECT feed, load_id, CAST(sum(row_cnt) AS BIGINT) AS row_cnt,
       count(*) FILTER (previous IS NULL) AS new_cnt,
       count(*) FILTER (previous <> state) AS changed_cnt,
       count(*) FILTER (previous = state) AS unchanged_cnt,
       (SELECT count(DISTINCT record_key) FROM states WHERE states.feed = compared.feed AND states.load_id < compared.load_id)
           - count(previous) AS absent_cnt
FROM compared
GROUP BY feed, load_id
