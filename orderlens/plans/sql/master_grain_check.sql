SELECT count(*) AS rows_in_orders_master,
       count(DISTINCT order_id) AS unique_order_id_in_orders_master,
       count(*) - count(DISTINCT order_id) - (CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END) AS duplicate_order_ids_in_orders_master
FROM order_master
