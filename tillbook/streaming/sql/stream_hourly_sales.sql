SELECT date_trunc('hour', sold_at) AS hour_start, item_cat, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(26, 2) AS revenue
FROM dated_sales
GROUP BY 1, 2
