SELECT payment_type_primary AS payment_type,
       round_even(avg(order_value) * 100, 0) / 100 AS mean,
       round_even(quantile_cont(order_value, 0.5) * 100, 0) / 100 AS median,
       count(order_value) AS count
FROM delivered_master WHERE payment_type_primary IS NOT NULL
GROUP BY payment_type_primary ORDER BY mean DESC, payment_type
