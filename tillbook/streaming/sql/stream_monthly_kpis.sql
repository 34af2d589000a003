SELECT year(sold_at)::INT AS year, month(sold_at)::INT AS month,
       sum(amount)::DECIMAL(26, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders,
       (((revenue * 200)::BIGINT + orders) // nullif(2 * orders, 0) * 0.01)::DECIMAL(26, 2)
           AS avg_order_value
FROM dated_sales
GROUP BY 1, 2
