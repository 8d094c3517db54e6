SELECT quantile_cont(order_value, 0.5) AS median_order_value,
       avg(order_value) AS mean_order_value,
       count(*) FILTER (WHERE order_value > 500) AS orders_above,
       100.0 * count(*) FILTER (WHERE order_value > 500) / nullif(count(*), 0) AS pct_above
FROM delivered_master
