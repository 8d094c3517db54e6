SELECT * FROM delivered_master
