SELECT CAST(coalesce(sum(is_late_delivery), 0) AS BIGINT) AS late_count,
       100.0 * coalesce(sum(is_late_delivery), 0) / nullif(count(*), 0) AS late_pct,
       count(*) FILTER (WHERE delivery_days <= 7) AS within_7_count,
       100.0 * count(*) FILTER (WHERE delivery_days <= 7) / nullif(count(*), 0) AS within_7_pct,
       count(*) FILTER (WHERE delivery_days <= 14) AS within_14_count,
       100.0 * count(*) FILTER (WHERE delivery_days <= 14) / nullif(count(*), 0) AS within_14_pct
FROM delivered_master
