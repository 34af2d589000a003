SELECT cust_name, count(*) AS total_orders, count(DISTINCT sale_date) AS distinct_order_days
FROM lines
GROUP BY ALL
HAVING total_orders >= 10 AND distinct_order_days >= 5
