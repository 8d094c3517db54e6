SELECT seller_state, customer_state, count(*) AS shipment_count,
       avg(2 * 6371 * asin(sqrt(pow(sin(radians(to_lat - from_lat) / 2), 2)
           + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lng - from_lng) / 2), 2)))) AS avg_distance_km,
       avg(freight) AS avg_freight, avg(delivery_days) AS avg_delivery_days, avg(is_late_delivery) AS late_delivery_rate
FROM (
  SELECT i.*, m.customer_state, m.geolocation_lat AS to_lat, m.geolocation_lng AS to_lng, m.delivery_days, m.is_late_delivery
  FROM delivered_master m
  JOIN (SELECT order_id, seller_id, any_value(seller_state) AS seller_state, any_value(geolocation_lat) AS from_lat,
               any_value(geolocation_lng) AS from_lng, sum(freight_value) AS freight
        FROM order_items_enriched GROUP BY order_id, seller_id) i ON i.order_id = m.order_id)
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
