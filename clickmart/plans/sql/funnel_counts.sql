count(*) FILTER (is_product) AS product_page,
count(*) FILTER (page_url_path = '/home') AS home_page,
count(*) FILTER (page_url_path = '/cart') AS cart_page,
count(*) FILTER (page_url_path = '/payment') AS payment_page,
count(*) FILTER (is_confirmation) AS confirm_page
