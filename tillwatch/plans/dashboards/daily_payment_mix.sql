SELECT order_date, category,
       sum(if(method = 'card', revenue, 0)) AS card_revenue,
       sum(if(method = 'wallet', revenue, 0)) AS wallet_revenue,
       sum(if(method = 'cod', revenue, 0)) AS cod_revenue,
       sum(if(method IN ('card', 'wallet', 'cod'), 0, revenue)) AS other_revenue,
       count(*) AS order_count, count(*) FILTER (method = 'cod') / count(*) AS cod_share
FROM (SELECT *, lower(trim(payment_method, ' ')) AS method FROM {dated_orders})
GROUP BY ALL
