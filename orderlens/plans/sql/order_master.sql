SELECT * FROM order_master
