SELECT sale_month AS month_start, item_cat,
       sum(quantity * coalesce(logged_price, item_price))::DECIMAL(26, 2) AS revenue_at_sale,
       sum(amount)::DECIMAL(26, 2) AS revenue_at_current,
       count(*) - count(logged_price) AS fallback_lines
FROM dated_sales
ASOF LEFT JOIN price_entries
    ON dated_sales.item_id = price_entries.item_id AND sold_at >= effective_at
GROUP BY 1, 2
