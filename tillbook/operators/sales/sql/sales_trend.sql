SELECT grain, period_start, sum(amount)::DECIMAL(26, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders
FROM dated_sales,
LATERAL (
    VALUES ('day', sale_date),
           ('week', sale_date - dayofweek(sale_date)::INT),
           ('month', sale_month),
           ('year', date_trunc('year', sale_date)::DATE)
) AS periods (grain, period_start)
GROUP BY grain, period_start
