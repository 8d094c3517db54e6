SELECT (SELECT count(*) FROM l_orders WHERE order_delivered_customer_date IS NULL) AS orders_missing_delivery_date,
       (SELECT count(*) FROM l_orders WHERE order_delivered_carrier_date IS NULL) AS orders_missing_carrier_date,
       (SELECT count(*) FROM l_orders WHERE order_approved_at IS NULL) AS orders_missing_approval_date,
       (SELECT count(*) FROM l_reviews WHERE review_comment_message IS NULL) AS reviews_missing_comment_message,
       (SELECT count(*) FROM l_products WHERE product_category_name IS NULL) AS products_missing_category_name
