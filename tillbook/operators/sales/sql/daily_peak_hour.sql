SELECT DISTINCT ON (sale_date) *
FROM (
    SELECT sale_date, sold_at AS peak_start,
           (sum(amount) OVER stretch)::DECIMAL(26, 2) AS peak_revenue,
           count(*) OVER stretch AS peak_lines,
           (sum(amount) OVER (PARTITION BY sale_date))::DECIMAL(26, 2) AS day_revenue
    FROM dated_sales
    WINDOW stretch AS (
        PARTITION BY sale_date ORDER BY sale_sec RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING
    )
)
ORDER BY sale_date, peak_revenue DESC, peak_start
