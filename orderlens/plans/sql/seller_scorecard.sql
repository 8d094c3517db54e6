SELECT seller_id, count(*) AS order_count, sum(items)::BIGINT AS item_count, sum(revenue) AS total_revenue,
       sum(late)::DOUBLE / nullif(sum(dated), 0) AS late_handover_rate, avg(delivery_days) AS avg_delivery_days,
       avg(is_late_delivery) AS late_delivery_rate, avg(review_score) FILTER (WHERE review_score > 0) AS avg_review_score
FROM (
  SELECT seller_id, order_id, count(*) AS items, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS revenue,
         count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late,
         count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND shipping_limit_date IS NOT NULL) AS dated,
         any_value(delivery_days) AS delivery_days, any_value(is_late_delivery) AS is_late_delivery, any_value(review_score) AS review_score
  FROM order_items_enriched
  JOIN (SELECT DISTINCT order_id, order_delivered_carrier_date, delivery_days, is_late_delivery, review_score FROM delivered_master) USING (order_id)
  WHERE seller_id IS NOT NULL GROUP BY seller_id, order_id)
GROUP BY seller_id
