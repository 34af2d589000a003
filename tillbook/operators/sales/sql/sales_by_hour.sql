SELECT hour(sold_at)::INT AS busiest_hours, sum(amount)::DECIMAL(26, 2) AS total_sales
FROM sales
GROUP BY 1
