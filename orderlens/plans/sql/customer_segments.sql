SELECT customer_unique_id, recency_days, order_count, total_revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // n)::INT AS monetary_score
FROM (
  SELECT customer_unique_id, count(*) AS order_count, round_even(sum(order_value) * 100, 0) / 100 AS total_revenue,
         (epoch_us(max(max(purchased_at)) OVER ()) - epoch_us(max(purchased_at))) / 86400e6 AS recency_days, count(*) OVER () AS n
  FROM customer_purchases
  GROUP BY customer_unique_id)
