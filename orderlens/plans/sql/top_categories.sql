SELECT primary_product_category AS product_category, sum(order_value) AS total_revenue, count(*) AS order_count
FROM delivered_master WHERE primary_product_category IS NOT NULL
GROUP BY primary_product_category ORDER BY total_revenue DESC, product_category LIMIT 15
