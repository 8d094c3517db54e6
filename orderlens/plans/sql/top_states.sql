SELECT customer_state AS state, count(*) AS order_count
FROM delivered_master WHERE customer_state IS NOT NULL
GROUP BY customer_state ORDER BY order_count DESC, state LIMIT 12
