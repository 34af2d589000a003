SELECT staff_id, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
       sum(amount)::DECIMAL(26, 2) AS total_revenue,
       (((sum(item_price) * 2000000)::BIGINT + count(*)) // (2 * count(*)) * 0.000001)
           ::DECIMAL(9, 6) AS avg_item_price,
       (rank() OVER (ORDER BY sum(amount) DESC))::INT AS revenue_rank
FROM credited_sales
GROUP BY staff_id
