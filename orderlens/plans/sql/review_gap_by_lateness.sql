SELECT count(*) FILTER (WHERE is_late_delivery = 0) AS ontime_count,
       avg(review_score) FILTER (WHERE is_late_delivery = 0) AS ontime_mean,
       count(*) FILTER (WHERE is_late_delivery = 1) AS late_count,
       avg(review_score) FILTER (WHERE is_late_delivery = 1) AS late_mean,
       avg(review_score) FILTER (WHERE is_late_delivery = 0) - avg(review_score) FILTER (WHERE is_late_delivery = 1) AS mean_gap
FROM delivered_master
