SELECT primary_seller_state AS seller_state,
       count(*) AS order_count,
       round_even(avg(delivery_days) * 10000, 0) / 10000 AS avg_delivery_days,
       round_even(avg(carrier_lag_days) * 10000, 0) / 10000 AS avg_carrier_lag,
       round_even(avg(is_late_delivery) * 10000, 0) / 10000 AS late_delivery_rate,
       round_even(avg(review_score) * 10000, 0) / 10000 AS avg_review_score
FROM delivered_master
WHERE primary_seller_state IS NOT NULL
GROUP BY primary_seller_state
HAVING count(*) >= 100
ORDER BY avg_delivery_days, seller_state
