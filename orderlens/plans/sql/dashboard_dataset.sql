WITH k AS (
  SELECT order_purchase_month AS month,
         round_even(avg(order_value) * 10000, 0) / 10000 AS month_avg_order_value,
         round_even(avg(is_late_delivery) * 10000, 0) / 10000 AS month_late_delivery_rate,
         round_even(avg(review_score) * 10000, 0) / 10000 AS month_avg_review_score,
         round_even(avg(delivery_days) * 10000, 0) / 10000 AS month_avg_delivery_days
  FROM delivered_master
  WHERE order_purchase_month IS NOT NULL
  GROUP BY order_purchase_month
)
SELECT m.*, k.month_avg_order_value, k.month_late_delivery_rate, k.month_avg_review_score, k.month_avg_delivery_days
FROM order_master m LEFT JOIN k ON m.order_purchase_month = k.month
