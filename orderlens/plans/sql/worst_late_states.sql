WITH s AS (
  SELECT customer_state AS state, count(*) AS total_orders,
         CAST(coalesce(sum(is_late_delivery), 0) AS BIGINT) AS late_orders,
         CAST(coalesce(sum(is_late_delivery), 0) AS DOUBLE) / count(*) AS late_rate
  FROM delivered_master WHERE customer_state IS NOT NULL GROUP BY customer_state
)
SELECT s.*, (SELECT avg(is_late_delivery) FROM delivered_master) AS national_late_rate
FROM s ORDER BY late_rate DESC, state LIMIT 12
