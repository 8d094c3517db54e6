WITH sold AS (
  SELECT DISTINCT order_id, product_id FROM l_items
  WHERE order_id IN (SELECT order_id FROM l_orders WHERE order_status = 'delivered')),
sizes AS (SELECT product_id, count(*) AS size FROM sold GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
  FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, order_count,
       order_count::DOUBLE * (SELECT count(DISTINCT order_id) FROM sold) / (a.size * b.size) AS lift
FROM pairs JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b
