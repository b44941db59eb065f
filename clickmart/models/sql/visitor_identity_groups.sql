WITH RECURSIVE {{clickstream}},
cookies AS (
    SELECT DISTINCT user_custom_id, user_domain_id
    FROM current_device
    WHERE user_custom_id <> '' AND user_domain_id <> '00000000-0000-0000-0000-000000000000'
),
links AS (SELECT DISTINCT a.user_custom_id AS a, b.user_custom_id AS b FROM cookies a JOIN cookies b USING (user_domain_id)),
reached(user_custom_id, other) AS (
    SELECT user_custom_id, user_custom_id FROM known_users
    UNION
    SELECT user_custom_id, b FROM reached JOIN links ON a = other
)
SELECT reached.user_custom_id, min(other) AS group_id, count(DISTINCT other) AS user_cnt,
       count(DISTINCT user_domain_id) AS cookie_cnt
FROM reached LEFT JOIN cookies ON cookies.user_custom_id = other
GROUP BY ALL
