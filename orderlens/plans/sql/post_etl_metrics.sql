SELECT round_even(CAST(count(*) FILTER (WHERE order_status = 'delivered') AS DOUBLE) / nullif(count(*), 0) * 10000, 0) / 10000 AS delivered_share,
       round_even(avg(is_late_delivery) FILTER (WHERE order_status = 'delivered') * 10000, 0) / 10000 AS late_delivery_rate_delivered,
       round_even(avg(review_score) FILTER (WHERE order_status = 'delivered') * 10000, 0) / 10000 AS avg_review_score_delivered,
       CAST(coalesce(sum(review_has_comment), 0) AS BIGINT) AS orders_with_review_comments,
       CAST(coalesce(sum(contains_missing_product_metadata), 0) AS BIGINT) AS orders_with_missing_product_metadata
FROM order_master
