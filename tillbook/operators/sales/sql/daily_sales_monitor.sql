WITH span AS (
    SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM dated_sales
),
grid AS (
    SELECT item_cat, unnest((FROM span))::DATE AS sale_date
    FROM (SELECT DISTINCT item_cat FROM dated_sales)
),
daily AS (
    SELECT item_cat, sale_date, coalesce(sum(amount), 0)::DECIMAL(26, 2) AS revenue
    FROM grid LEFT JOIN dated_sales USING (item_cat, sale_date)
    GROUP BY 1, 2
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY item_cat ORDER BY sale_date ROWS 6 PRECEDING))
           ::DECIMAL(26, 2) AS revenue_7_days,
       CASE WHEN count(*) OVER earlier = 5 THEN quantile_disc(revenue, 0.5) OVER earlier END
           AS usual_revenue,
       CASE WHEN usual_revenue IS NULL THEN NULL
            WHEN revenue > 2 * usual_revenue THEN 'spike'
            WHEN 2 * revenue < usual_revenue THEN 'drop'
            ELSE 'normal' END AS status
FROM daily
WINDOW earlier AS (
    PARTITION BY item_cat, dayofweek(sale_date)
    ORDER BY sale_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
