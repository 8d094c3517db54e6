SELECT 'SP' AS state,
       count(*) FILTER (WHERE trim(customer_state, (SELECT w FROM ws)) = 'SP') AS order_count,
       coalesce(100.0 * count(*) FILTER (WHERE trim(customer_state, (SELECT w FROM ws)) = 'SP') / nullif(count(*), 0), 0.0) AS share_pct
FROM delivered_master
