SELECT count(*) FILTER (WHERE purchase_weekday IN ('Saturday', 'Sunday')) AS weekend_orders,
       100.0 * count(*) FILTER (WHERE purchase_weekday IN ('Saturday', 'Sunday')) / nullif(count(*), 0) AS weekend_pct
FROM delivered_master
