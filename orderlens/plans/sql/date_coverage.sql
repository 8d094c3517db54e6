SELECT count(*) AS rows, CAST(50 AS BIGINT) AS columns,
       CAST(min(order_purchase_timestamp) AS DATE) AS first_purchase_date,
       CAST(max(order_purchase_timestamp) AS DATE) AS last_purchase_date
FROM delivered_master
