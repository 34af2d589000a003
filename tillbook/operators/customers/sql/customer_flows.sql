WITH came AS (
    SELECT DISTINCT cust_name, sale_month AS month_start,
           min(sale_month) OVER (PARTITION BY cust_name) AS first_month
    FROM visits
),
came_before AS (
    SELECT cust_name, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM came
)
SELECT month_start,
       count(first_month) AS active_customers,
       count(*) FILTER (first_month = month_start) AS new_customers,
       count(first_month) FILTER (was_active) AS retained_customers,
       count(*) FILTER (first_month < month_start AND was_active IS NULL) AS returned_customers,
       count(*) FILTER (first_month IS NULL) AS lost_customers
FROM came FULL JOIN came_before USING (cust_name, month_start)
WHERE month_start <= (SELECT max(sale_month) FROM visits)
GROUP BY month_start
