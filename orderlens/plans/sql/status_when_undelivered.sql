SELECT order_status, count(*) AS order_count FROM shop_orders
WHERE order_delivered_customer_date IS NULL AND order_status IS NOT NULL
GROUP BY order_status ORDER BY order_count DESC, order_status
