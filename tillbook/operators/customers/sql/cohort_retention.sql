WITH activity AS (
    SELECT DISTINCT cust_name, min(sale_month) OVER (PARTITION BY cust_name) AS cohort_month,
           date_diff('month', cohort_month, sale_month) AS months_since
    FROM visits
),
grid AS (
    SELECT cohort_month, count(DISTINCT cust_name) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, (SELECT max(sale_month) FROM visits)) + 1))
               AS months_since
    FROM activity
    GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
       count(cust_name) AS active_customers, count(cust_name) / cohort_size AS retention
FROM grid LEFT JOIN activity USING (cohort_month, months_since)
GROUP BY cohort_month, grid.months_since, cohort_size
