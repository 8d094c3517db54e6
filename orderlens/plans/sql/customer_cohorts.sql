SELECT cohort_month, months_since_first::INT AS months_since_first, cohort_size, count(DISTINCT p.customer_unique_id) AS active_customers,
       count(DISTINCT p.customer_unique_id) / cohort_size AS retention_rate, coalesce(sum(p.order_value), 0) AS total_revenue
FROM (
  SELECT strftime(first_month, '%Y-%m') AS cohort_month, first_month, count(*) AS cohort_size,
         unnest(range(datediff('month', first_month, max(max(last_month)) OVER ()) + 1)) AS months_since_first
  FROM (SELECT customer_unique_id, date_trunc('month', min(purchased_at)) AS first_month, date_trunc('month', max(purchased_at)) AS last_month
        FROM customer_purchases GROUP BY customer_unique_id)
  GROUP BY first_month) c
LEFT JOIN (SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_unique_id)) AS won_in FROM customer_purchases) p
  ON p.won_in = c.first_month AND datediff('month', p.won_in, p.purchased_at) = c.months_since_first
GROUP BY cohort_month, months_since_first, cohort_size
