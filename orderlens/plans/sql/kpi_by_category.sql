SELECT primary_product_category AS product_category,
       round_even(sum(order_value) * 10000, 0) / 10000 AS total_revenue,
       count(order_id) AS order_count,
       round_even(avg(order_value) * 10000, 0) / 10000 AS avg_order_value,
       round_even(avg(is_late_delivery) * 10000, 0) / 10000 AS late_delivery_rate,
       round_even(avg(review_score) * 10000, 0) / 10000 AS avg_review_score,
       round_even(avg(delivery_days) * 10000, 0) / 10000 AS avg_delivery_days
FROM delivered_master
WHERE primary_product_category IS NOT NULL
GROUP BY primary_product_category
ORDER BY total_revenue DESC, product_category
