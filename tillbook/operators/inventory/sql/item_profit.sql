SELECT item_id, sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(26, 2) AS revenue, unit_cost,
       round(revenue - units * unit_cost, 2)::DECIMAL(26, 2) AS profit
FROM sales LEFT JOIN recipe_costs USING (sku)
GROUP BY item_id, unit_cost
