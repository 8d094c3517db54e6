SELECT * FROM l_orders
