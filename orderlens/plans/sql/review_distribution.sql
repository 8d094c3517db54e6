SELECT review_score, count(*) AS order_count FROM delivered_master
WHERE review_score IS NOT NULL GROUP BY review_score ORDER BY review_score
