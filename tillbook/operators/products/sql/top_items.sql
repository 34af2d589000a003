SELECT item_name, item_id, sum(quantity)::BIGINT AS quantity_sold,
       sum(amount)::DECIMAL(26, 2) AS revenue_contribution
FROM sales
GROUP BY 1, 2
QUALIFY row_number() OVER (ORDER BY sum(quantity) DESC, item_id) <= 5
