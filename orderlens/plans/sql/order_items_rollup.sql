SELECT * FROM order_items_rollup
