SELECT mart, row_cnt, CAST(coalesce(total, 0) AS BIGINT) AS total
FROM (
    SELECT 'hourly_funnel' AS mart, count(*) AS row_cnt,
           sum(product_page + home_page + cart_page + payment_page + confirm_page) AS total
    FROM ({{hourly_funnel}})
    UNION ALL
    SELECT 'hourly_product_purchases', count(*), sum(purchase_cnt) FROM ({{hourly_product_purchases}})
    UNION ALL
    SELECT 'top_purchase_pages', count(*), sum(user_buy_cnt) FROM ({{top_purchase_pages}})
    UNION ALL
    SELECT 'purchases_by_campaign', count(*), sum(user_buy_cnt) FROM ({{purchases_by_campaign}})
    UNION ALL
    SELECT 'user_share_by_source', count(*), sum(user_cnt) FROM ({{user_share_by_source}})
    UNION ALL
    SELECT 'hourly_funnel_by_platform', count(*), sum(product_page + home_page + cart_page + payment_page + confirm_page)
    FROM ({{hourly_funnel_by_platform}})
    UNION ALL
    SELECT 'hourly_product_purchases_by_platform', count(*), sum(purchase_cnt)
    FROM ({{hourly_product_purchases_by_platform}})
    UNION ALL
    SELECT 'top_purchase_pages_by_platform', count(*), sum(user_buy_cnt) FROM ({{top_purchase_pages_by_platform}})
    UNION ALL
    SELECT 'buyer_profile', count(*), sum(user_buy_cnt) FROM ({{buyer_profile}})
)
