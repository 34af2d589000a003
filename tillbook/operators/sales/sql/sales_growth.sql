WITH span AS (
    SELECT generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH) FROM dated_sales
),
grid AS (
    SELECT item_cat, unnest((FROM span))::DATE AS sale_month
    FROM (SELECT DISTINCT item_cat FROM dated_sales)
),
monthly AS (
    SELECT item_cat, sale_month AS month_start, coalesce(sum(amount), 0)::DECIMAL(26, 2) AS revenue
    FROM grid LEFT JOIN dated_sales USING (item_cat, sale_month)
    GROUP BY 1, 2
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY item_cat, year(month_start) ORDER BY month_start))
           ::DECIMAL(26, 2) AS year_to_date,
       revenue / nullif(lag(revenue, 1) OVER category, 0) - 1 AS month_growth,
       revenue / nullif(lag(revenue, 12) OVER category, 0) - 1 AS year_growth
FROM monthly
WINDOW category AS (PARTITION BY item_cat ORDER BY month_start)
