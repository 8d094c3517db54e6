SELECT sum(order_value) AS total_revenue,
       avg(order_value) AS avg_order_value,
       quantile_cont(delivery_days, 0.5) AS median_delivery_days,
       avg(is_late_delivery) AS late_delivery_rate,
       avg(review_score) AS avg_review_score,
       100.0 * count(*) FILTER (WHERE payment_type_primary = 'credit_card') / nullif(count(*), 0) AS credit_card_share_pct
FROM delivered_master
