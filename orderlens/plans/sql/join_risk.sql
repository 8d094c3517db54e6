SELECT (SELECT count(DISTINCT order_id) FROM shop_orders) AS orders_unique_order_id,
       (SELECT count(DISTINCT order_id) FROM order_items) AS order_items_unique_order_id,
       (SELECT count(DISTINCT order_id) FROM order_payments) AS payments_unique_order_id,
       (SELECT count(DISTINCT order_id) FROM order_reviews) AS reviews_unique_order_id,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)) AS max_items_per_order,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id)) AS max_payments_per_order
