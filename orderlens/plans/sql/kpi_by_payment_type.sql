WITH k AS (
  SELECT payment_type_primary AS payment_type,
         count(*) AS order_count,
         round_even(sum(order_value) * 10000, 0) / 10000 AS total_revenue,
         round_even(avg(order_value) * 10000, 0) / 10000 AS avg_order_value,
         round_even(avg(payment_installments_max) * 10000, 0) / 10000 AS avg_installments
  FROM delivered_master
  WHERE payment_type_primary IS NOT NULL
  GROUP BY payment_type_primary
)
SELECT payment_type, order_count, total_revenue, avg_order_value, avg_installments,
       round_even(100.0 * order_count / sum(order_count) OVER () * 100, 0) / 100 AS order_share_pct,
       round_even(100.0 * total_revenue / sum(total_revenue) OVER () * 100, 0) / 100 AS revenue_share_pct
FROM k
ORDER BY payment_type
