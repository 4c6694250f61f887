-- All 24 hours of every date that has an order.
SELECT order_date + to_hours(unnest(range(24))) AS hour_start
FROM (SELECT DISTINCT order_date FROM {dated_orders})
