SELECT order_purchase_month AS month, count(*) AS order_count
FROM delivered_master WHERE order_purchase_month IS NOT NULL
GROUP BY order_purchase_month ORDER BY month
