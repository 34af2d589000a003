SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT cust_name, (DATE '2025-01-01' - max(sale_date))::INT AS recency_days,
           count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(26, 2) AS spend
    FROM dated_sales
    WHERE cust_name IS NOT NULL AND sale_date < DATE '2025-01-01'
    GROUP BY cust_name
)
