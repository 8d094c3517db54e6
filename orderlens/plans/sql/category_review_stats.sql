WITH top AS (
  SELECT primary_product_category AS product_category FROM delivered_master
  WHERE primary_product_category IS NOT NULL
  GROUP BY primary_product_category ORDER BY count(*) DESC, product_category LIMIT 8
)
SELECT d.primary_product_category AS product_category,
       round_even(quantile_cont(review_score, 0.5) * 1000, 0) / 1000 AS median,
       round_even(avg(review_score) * 1000, 0) / 1000 AS mean,
       count(review_score) AS count
FROM delivered_master d JOIN top t ON d.primary_product_category = t.product_category
GROUP BY d.primary_product_category ORDER BY median, product_category
