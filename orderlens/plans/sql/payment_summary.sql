SELECT payment_type_primary AS payment_type, count(*) AS order_count, avg(order_value) AS avg_order_value
FROM delivered_master WHERE payment_type_primary IS NOT NULL
GROUP BY payment_type_primary ORDER BY order_count DESC, payment_type
