WITH {{clickstream}},
referrals AS (
    SELECT click_id, bool_or(is_confirmation) OVER (PARTITION BY click_id) AS converted,
           regexp_extract(translate(referer_url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '^https?://(?:[^/?#]*@)?([^/?#@]*?)(?::[0-9]+)?(?:[/?#]|$)', 1) AS referer_host
    FROM views
)
SELECT referer_host, count(*) AS view_cnt, count(DISTINCT click_id) AS click_cnt,
       count(DISTINCT click_id) FILTER (converted) AS converted_cnt
FROM referrals
GROUP BY ALL
