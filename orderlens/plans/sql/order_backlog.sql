WITH placed AS (
  SELECT order_id, any_value(order_purchase_timestamp) AS bought, any_value(order_approved_at) AS approved,
         any_value(order_delivered_carrier_date) AS carried, any_value(order_delivered_customer_date) AS arrived,
         any_value(order_estimated_delivery_date) AS due
  FROM l_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_status IS DISTINCT FROM 'canceled' AND order_status IS DISTINCT FROM 'unavailable'
    AND (order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL)
  GROUP BY order_id),
days AS (SELECT unnest(generate_series(min(bought)::DATE, max(bought)::DATE, INTERVAL 1 DAY))::DATE AS day FROM placed),
ends AS (SELECT day, day + INTERVAL 1 DAY AS midnight FROM days)
SELECT day,
       count(bought) FILTER (WHERE coalesce(carried >= midnight, true) AND coalesce(approved >= midnight, true)) AS awaiting_approval,
       count(bought) FILTER (WHERE coalesce(carried >= midnight, true) AND approved < midnight) AS awaiting_carrier,
       count(bought) FILTER (WHERE carried < midnight) AS in_transit,
       count(bought) FILTER (WHERE due < midnight) AS overdue
FROM ends LEFT JOIN placed ON bought < midnight AND coalesce(arrived >= midnight, true)
GROUP BY day
