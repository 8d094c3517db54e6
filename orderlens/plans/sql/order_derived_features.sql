SELECT order_id, order_purchase_date, order_purchase_month, order_purchase_quarter, order_purchase_year,
       purchase_weekday, delivery_days, approval_lag_days, carrier_lag_days, estimated_delivery_gap_days,
       is_delivered, is_canceled, is_late_delivery, order_value, payment_gap_value, review_label
FROM order_master
