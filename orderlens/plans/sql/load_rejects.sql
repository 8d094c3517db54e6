SELECT 'shop_orders' AS source_table, column_name, 'bad_date' AS problem, trim(order_id, (SELECT w FROM ws)) AS order_id, value
FROM (UNPIVOT (SELECT DISTINCT * FROM shop_orders) ON order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date INTO NAME column_name VALUE value)
WHERE NOT regexp_full_match(trim(value, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
   OR coalesce(try_strptime(trim(value, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(value, (SELECT w FROM ws)), '%Y-%m-%d')) IS NULL
UNION ALL
SELECT 'order_items' AS source_table, column_name, 'bad_date' AS problem, trim(order_id, (SELECT w FROM ws)) AS order_id, value
FROM (UNPIVOT (SELECT DISTINCT * FROM order_items) ON shipping_limit_date INTO NAME column_name VALUE value)
WHERE NOT regexp_full_match(trim(value, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
   OR coalesce(try_strptime(trim(value, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(value, (SELECT w FROM ws)), '%Y-%m-%d')) IS NULL
UNION ALL
SELECT 'order_reviews' AS source_table, column_name, 'bad_date' AS problem, trim(order_id, (SELECT w FROM ws)) AS order_id, value
FROM (UNPIVOT (SELECT DISTINCT * FROM order_reviews) ON review_creation_date, review_answer_timestamp INTO NAME column_name VALUE value)
WHERE NOT regexp_full_match(trim(value, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
   OR coalesce(try_strptime(trim(value, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(value, (SELECT w FROM ws)), '%Y-%m-%d')) IS NULL
UNION ALL
SELECT 'order_items', 'order_id', 'no_match', trim(order_id, (SELECT w FROM ws)), order_id FROM (SELECT DISTINCT * FROM order_items)
WHERE trim(order_id, (SELECT w FROM ws)) NOT IN (SELECT trim(order_id, (SELECT w FROM ws)) FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_payments', 'order_id', 'no_match', trim(order_id, (SELECT w FROM ws)), order_id FROM (SELECT DISTINCT * FROM order_payments)
WHERE trim(order_id, (SELECT w FROM ws)) NOT IN (SELECT trim(order_id, (SELECT w FROM ws)) FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_reviews', 'order_id', 'no_match', trim(order_id, (SELECT w FROM ws)), order_id FROM (SELECT DISTINCT * FROM order_reviews)
WHERE trim(order_id, (SELECT w FROM ws)) NOT IN (SELECT trim(order_id, (SELECT w FROM ws)) FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_orders', 'customer_id', 'no_match', trim(order_id, (SELECT w FROM ws)), customer_id FROM (SELECT DISTINCT * FROM shop_orders)
WHERE trim(customer_id, (SELECT w FROM ws)) NOT IN (SELECT trim(customer_id, (SELECT w FROM ws)) FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'product_id', 'no_match', trim(order_id, (SELECT w FROM ws)), product_id FROM (SELECT DISTINCT * FROM order_items)
WHERE trim(product_id, (SELECT w FROM ws)) NOT IN (SELECT trim(product_id, (SELECT w FROM ws)) FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'seller_id', 'no_match', trim(order_id, (SELECT w FROM ws)), seller_id FROM (SELECT DISTINCT * FROM order_items)
WHERE trim(seller_id, (SELECT w FROM ws)) NOT IN (SELECT trim(seller_id, (SELECT w FROM ws)) FROM sellers WHERE seller_id IS NOT NULL)
