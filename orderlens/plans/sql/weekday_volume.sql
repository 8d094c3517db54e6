WITH days AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                        (6, 'Saturday'), (7, 'Sunday')) AS t(weekday_index, weekday)
), counts AS (
  SELECT purchase_weekday AS weekday, count(*) AS order_count FROM delivered_master
  WHERE purchase_weekday IS NOT NULL GROUP BY purchase_weekday
)
SELECT CAST(d.weekday_index AS INTEGER) AS weekday_index, d.weekday, c.order_count
FROM days d LEFT JOIN counts c USING (weekday) ORDER BY weekday_index
