-- Shared CTEs: the nine raw tables after the load rule, the cleaned dimensions,
-- the item fact, the per-order rollups and the order master (DuckDB SQL).
-- Characters stripped by the load rule (Unicode whitespace, as str.strip).
ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
l_orders AS (SELECT
    trim(order_id, (SELECT w FROM ws)) AS order_id,
    trim(customer_id, (SELECT w FROM ws)) AS customer_id,
    trim(order_status, (SELECT w FROM ws)) AS order_status,
    CASE WHEN regexp_full_match(trim(order_purchase_timestamp, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(trim(order_purchase_timestamp, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_purchase_timestamp, (SELECT w FROM ws)), '%Y-%m-%d')) END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(trim(order_approved_at, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(trim(order_approved_at, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_approved_at, (SELECT w FROM ws)), '%Y-%m-%d')) END AS order_approved_at,
    CASE WHEN regexp_full_match(trim(order_delivered_carrier_date, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(trim(order_delivered_carrier_date, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_delivered_carrier_date, (SELECT w FROM ws)), '%Y-%m-%d')) END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(trim(order_delivered_customer_date, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(trim(order_delivered_customer_date, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_delivered_customer_date, (SELECT w FROM ws)), '%Y-%m-%d')) END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(trim(order_estimated_delivery_date, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(trim(order_estimated_delivery_date, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_estimated_delivery_date, (SELECT w FROM ws)), '%Y-%m-%d')) END AS order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM shop_orders)),
l_customers AS (SELECT
    trim(customer_id, (SELECT w FROM ws)) AS customer_id,
    trim(customer_unique_id, (SELECT w FROM ws)) AS customer_unique_id,
    customer_zip_code_prefix,
    trim(customer_city, (SELECT w FROM ws)) AS customer_city,
    trim(customer_state, (SELECT w FROM ws)) AS customer_state
  FROM (SELECT DISTINCT * FROM shop_customers)),
l_geo AS (SELECT
    geolocation_zip_code_prefix,
    geolocation_lat,
    geolocation_lng,
    trim(geolocation_city, (SELECT w FROM ws)) AS geolocation_city,
    trim(geolocation_state, (SELECT w FROM ws)) AS geolocation_state
  FROM (SELECT DISTINCT * FROM geo_points)),
l_items AS (SELECT
    trim(order_id, (SELECT w FROM ws)) AS order_id,
    order_item_id,
    trim(product_id, (SELECT w FROM ws)) AS product_id,
    trim(seller_id, (SELECT w FROM ws)) AS seller_id,
    CASE WHEN regexp_full_match(trim(shipping_limit_date, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(trim(shipping_limit_date, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(shipping_limit_date, (SELECT w FROM ws)), '%Y-%m-%d')) END AS shipping_limit_date,
    price,
    freight_value
  FROM (SELECT DISTINCT * FROM order_items)),
l_payments AS (SELECT
    trim(order_id, (SELECT w FROM ws)) AS order_id,
    payment_sequential,
    trim(payment_type, (SELECT w FROM ws)) AS payment_type,
    payment_installments,
    payment_value
  FROM (SELECT DISTINCT * FROM order_payments)),
l_reviews AS (SELECT
    trim(review_id, (SELECT w FROM ws)) AS review_id,
    trim(order_id, (SELECT w FROM ws)) AS order_id,
    review_score,
    trim(review_comment_title, (SELECT w FROM ws)) AS review_comment_title,
    trim(review_comment_message, (SELECT w FROM ws)) AS review_comment_message,
    CASE WHEN regexp_full_match(trim(review_creation_date, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(trim(review_creation_date, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(review_creation_date, (SELECT w FROM ws)), '%Y-%m-%d')) END AS review_creation_date,
    CASE WHEN regexp_full_match(trim(review_answer_timestamp, (SELECT w FROM ws)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(trim(review_answer_timestamp, (SELECT w FROM ws)), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(review_answer_timestamp, (SELECT w FROM ws)), '%Y-%m-%d')) END AS review_answer_timestamp
  FROM (SELECT DISTINCT * FROM order_reviews)),
l_products AS (SELECT
    trim(product_id, (SELECT w FROM ws)) AS product_id,
    trim(product_category_name, (SELECT w FROM ws)) AS product_category_name,
    product_name_lenght,
    product_description_lenght,
    product_photos_qty,
    product_weight_g,
    product_length_cm,
    product_height_cm,
    product_width_cm
  FROM (SELECT DISTINCT * FROM products)),
l_sellers AS (SELECT
    trim(seller_id, (SELECT w FROM ws)) AS seller_id,
    seller_zip_code_prefix,
    trim(seller_city, (SELECT w FROM ws)) AS seller_city,
    trim(seller_state, (SELECT w FROM ws)) AS seller_state
  FROM (SELECT DISTINCT * FROM sellers)),
l_category_names AS (SELECT
    trim(product_category_name, (SELECT w FROM ws)) AS product_category_name,
    trim(product_category_name_english, (SELECT w FROM ws)) AS product_category_name_english
  FROM (SELECT DISTINCT * FROM category_names)),
geolocation_lookup AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         avg(geolocation_lat) AS geolocation_lat,
         avg(geolocation_lng) AS geolocation_lng,
         (SELECT first(v ORDER BY n DESC, v ASC) FROM (
            SELECT geolocation_city AS v, count(*) AS n FROM l_geo g2
            WHERE g2.geolocation_zip_code_prefix = g.geolocation_zip_code_prefix AND v IS NOT NULL GROUP BY v)) AS geolocation_city,
         (SELECT first(v ORDER BY n DESC, v ASC) FROM (
            SELECT geolocation_state AS v, count(*) AS n FROM l_geo g2
            WHERE g2.geolocation_zip_code_prefix = g.geolocation_zip_code_prefix AND v IS NOT NULL GROUP BY v)) AS geolocation_state
  FROM l_geo g
  WHERE geolocation_zip_code_prefix IS NOT NULL
  GROUP BY geolocation_zip_code_prefix
),
product_medians AS (
  SELECT quantile_cont(product_name_lenght, 0.5) AS m1, quantile_cont(product_description_lenght, 0.5) AS m2,
         quantile_cont(product_photos_qty, 0.5) AS m3, quantile_cont(product_weight_g, 0.5) AS m4,
         quantile_cont(product_length_cm, 0.5) AS m5, quantile_cont(product_height_cm, 0.5) AS m6,
         quantile_cont(product_width_cm, 0.5) AS m7
  FROM l_products
),
clean_products AS (
  SELECT p.product_id, p.product_category_name,
         coalesce(p.product_name_lenght, m.m1) AS product_name_lenght,
         coalesce(p.product_description_lenght, m.m2) AS product_description_lenght,
         coalesce(p.product_photos_qty, m.m3) AS product_photos_qty,
         coalesce(p.product_weight_g, m.m4) AS product_weight_g,
         coalesce(p.product_length_cm, m.m5) AS product_length_cm,
         coalesce(p.product_height_cm, m.m6) AS product_height_cm,
         coalesce(p.product_width_cm, m.m7) AS product_width_cm,
         t.product_category_name_english,
         coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name_clean,
         coalesce(p.product_length_cm, m.m5) * coalesce(p.product_height_cm, m.m6) * coalesce(p.product_width_cm, m.m7) AS product_volume_cm3,
         CAST(CASE WHEN p.product_category_name IS NULL OR p.product_name_lenght IS NULL OR p.product_description_lenght IS NULL
                    OR p.product_photos_qty IS NULL OR p.product_weight_g IS NULL OR p.product_length_cm IS NULL
                    OR p.product_height_cm IS NULL OR p.product_width_cm IS NULL THEN 1 ELSE 0 END AS INTEGER) AS product_has_missing_metadata
  FROM l_products p
  LEFT JOIN l_category_names t ON p.product_category_name = t.product_category_name
  CROSS JOIN product_medians m
),
clean_reviews AS (
  SELECT review_id, order_id, review_score,
         coalesce(review_comment_title, 'no_title') AS review_comment_title,
         coalesce(review_comment_message, 'no_comment') AS review_comment_message,
         review_creation_date, review_answer_timestamp,
         CAST(coalesce(review_comment_message, 'no_comment') <> 'no_comment' AS INTEGER) AS review_has_comment
  FROM l_reviews
),
clean_customers AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix AS zip_code_prefix,
         g.geolocation_lat, g.geolocation_lng, g.geolocation_city, g.geolocation_state,
         coalesce(c.customer_city, g.geolocation_city) AS customer_city,
         coalesce(c.customer_state, g.geolocation_state) AS customer_state
  FROM l_customers c LEFT JOIN geolocation_lookup g ON c.customer_zip_code_prefix = g.zip_code_prefix
),
clean_sellers AS (
  SELECT s.seller_id, s.seller_zip_code_prefix AS zip_code_prefix,
         g.geolocation_lat, g.geolocation_lng, g.geolocation_city, g.geolocation_state,
         coalesce(s.seller_city, g.geolocation_city) AS seller_city,
         coalesce(s.seller_state, g.geolocation_state) AS seller_state
  FROM l_sellers s LEFT JOIN geolocation_lookup g ON s.seller_zip_code_prefix = g.zip_code_prefix
),
order_items_enriched AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
         p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
         p.product_category_name_english, p.product_category_name_clean, p.product_volume_cm3, p.product_has_missing_metadata,
         s.zip_code_prefix, s.geolocation_lat, s.geolocation_lng, s.geolocation_city, s.geolocation_state, s.seller_city, s.seller_state
  FROM l_items i
  LEFT JOIN clean_products p ON i.product_id = p.product_id
  LEFT JOIN clean_sellers s ON i.seller_id = s.seller_id
),
item_category_counts AS (
  SELECT order_id, product_category_name_clean AS v, count(*) AS n FROM order_items_enriched
  WHERE product_category_name_clean IS NOT NULL GROUP BY ALL
),
item_state_counts AS (
  SELECT order_id, seller_state AS v, count(*) AS n FROM order_items_enriched
  WHERE seller_state IS NOT NULL GROUP BY ALL
),
order_items_rollup AS (
  SELECT f.order_id,
         count(order_item_id) AS item_count,
         count(DISTINCT product_id) AS unique_products,
         count(DISTINCT seller_id) AS unique_sellers,
         coalesce(sum(price), 0.0) AS total_price,
         coalesce(sum(freight_value), 0.0) AS total_freight,
         avg(price) AS avg_item_price,
         max(price) AS max_item_price,
         any_value(c.v) AS primary_product_category,
         any_value(s.v) AS primary_seller_state,
         max(product_has_missing_metadata) AS contains_missing_product_metadata
  FROM order_items_enriched f
  LEFT JOIN (SELECT order_id, first(v ORDER BY n DESC, v ASC) AS v FROM item_category_counts GROUP BY order_id) c USING (order_id)
  LEFT JOIN (SELECT order_id, first(v ORDER BY n DESC, v ASC) AS v FROM item_state_counts GROUP BY order_id) s USING (order_id)
  WHERE f.order_id IS NOT NULL
  GROUP BY f.order_id
),
payment_type_counts AS (
  SELECT order_id, payment_type AS v, count(*) AS n FROM l_payments WHERE payment_type IS NOT NULL GROUP BY ALL
),
payments_rollup AS (
  SELECT p.order_id,
         count(payment_sequential) AS payment_records,
         coalesce(sum(payment_value), 0.0) AS payment_value_total,
         max(payment_installments) AS payment_installments_max,
         any_value(t.v) AS payment_type_primary,
         count(DISTINCT payment_type) AS payment_types_count
  FROM l_payments p
  LEFT JOIN (SELECT order_id, first(v ORDER BY n DESC, v ASC) AS v FROM payment_type_counts GROUP BY order_id) t USING (order_id)
  WHERE p.order_id IS NOT NULL
  GROUP BY p.order_id
),
reviews_rollup AS (
  SELECT order_id,
         avg(review_score) AS review_score,
         max(review_has_comment) AS review_has_comment,
         min(review_creation_date) AS review_created_at,
         max(review_answer_timestamp) AS review_answered_at
  FROM clean_reviews WHERE order_id IS NOT NULL GROUP BY order_id
),
master_joined AS (
  SELECT o.*, c.customer_unique_id, c.zip_code_prefix, c.geolocation_lat, c.geolocation_lng, c.geolocation_city,
         c.geolocation_state, c.customer_city, c.customer_state,
         i.item_count, i.unique_products, i.unique_sellers, i.total_price, i.total_freight, i.avg_item_price,
         i.max_item_price, i.primary_product_category, i.primary_seller_state, i.contains_missing_product_metadata,
         p.payment_records, p.payment_value_total, p.payment_installments_max, p.payment_type_primary, p.payment_types_count,
         coalesce(r.review_score, 0.0) AS review_score, r.review_has_comment, r.review_created_at, r.review_answered_at,
         coalesce(i.total_price, 0.0) + coalesce(i.total_freight, 0.0) AS order_value,
         date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400000000.0 AS estimated_delivery_gap_days
  FROM l_orders o
  LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
  LEFT JOIN order_items_rollup i ON o.order_id = i.order_id
  LEFT JOIN payments_rollup p ON o.order_id = p.order_id
  LEFT JOIN reviews_rollup r ON o.order_id = r.order_id
),
order_master AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date,
         customer_unique_id, zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
         customer_city, customer_state,
         item_count, unique_products, unique_sellers, total_price, total_freight, avg_item_price, max_item_price,
         primary_product_category, primary_seller_state, contains_missing_product_metadata,
         payment_records, payment_value_total, payment_installments_max, payment_type_primary, payment_types_count,
         review_score, review_has_comment, review_created_at, review_answered_at,
         CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
         strftime(order_purchase_timestamp, '%Y-%m') AS order_purchase_month,
         CAST(year(order_purchase_timestamp) AS VARCHAR) || 'Q' || CAST(quarter(order_purchase_timestamp) AS VARCHAR) AS order_purchase_quarter,
         CAST(year(order_purchase_timestamp) AS INTEGER) AS order_purchase_year,
         dayname(order_purchase_timestamp) AS purchase_weekday,
         date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0 AS delivery_days,
         date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 86400000000.0 AS approval_lag_days,
         date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400000000.0 AS carrier_lag_days,
         estimated_delivery_gap_days,
         CAST(order_status = 'delivered' AS INTEGER) AS is_delivered,
         CAST(order_status = 'canceled' AS INTEGER) AS is_canceled,
         CAST(coalesce(order_status = 'delivered' AND estimated_delivery_gap_days > 0, false) AS INTEGER) AS is_late_delivery,
         order_value,
         payment_value_total - order_value AS payment_gap_value,
         CASE WHEN review_score > -0.1 AND review_score <= 0.1 THEN 'no_review'
              WHEN review_score > 0.1 AND review_score <= 2 THEN 'poor'
              WHEN review_score > 2 AND review_score <= 3 THEN 'neutral'
              WHEN review_score > 3 AND review_score <= 4 THEN 'good'
              WHEN review_score > 4 AND review_score <= 5 THEN 'excellent' END AS review_label
  FROM master_joined
),
delivered_master AS (
  SELECT * FROM order_master WHERE order_status = 'delivered'
),
customer_purchases AS (
  SELECT customer_unique_id, order_id, any_value(order_value) AS order_value, min(order_purchase_timestamp) AS purchased_at
  FROM delivered_master WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
  GROUP BY customer_unique_id, order_id)
