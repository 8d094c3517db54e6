SELECT order_id, order_status, coalesce(item_count, 0) AS item_count, coalesce(payment_records, 0) AS payment_records,
       order_value, payment_value_total, gap AS payment_gap_value
FROM (
  SELECT *, round_even((payment_value_total - order_value) * 100, 0) / 100 AS gap
  FROM (
    SELECT order_id, o.order_status, o.order_id IS NOT NULL AS known, i.item_count, i.order_id IS NOT NULL AS has_items, p.payment_records,
           coalesce(i.total_price + i.total_freight, 0) AS order_value, p.payment_value_total
    FROM (SELECT order_id, min(order_status) AS order_status FROM l_orders WHERE order_id IS NOT NULL GROUP BY order_id) o
    FULL JOIN order_items_rollup i USING (order_id)
    FULL JOIN payments_rollup p USING (order_id)))
WHERE NOT known OR NOT has_items OR payment_value_total IS NULL OR gap <> 0
