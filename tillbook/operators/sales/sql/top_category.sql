SELECT item_cat AS profitable_category,
       coalesce(sum(quantity) FILTER (mark = 'out'), 0)::BIGINT AS quantity_sold_out,
       coalesce(sum(quantity) FILTER (mark = 'in'), 0)::BIGINT AS quantity_sold_in,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(amount)::DECIMAL(26, 2) AS revenue_per_category
FROM sales
GROUP BY 1
QUALIFY row_number() OVER (ORDER BY sum(quantity) DESC, item_cat) = 1
