SELECT dt_hour, browser_name, device_type, product_page, confirm_page,
       round_even(confirm_page / nullif(product_page, 0) * 100, 0) / 100 AS lead_ratio
FROM ({{hourly_funnel_by_platform}})
