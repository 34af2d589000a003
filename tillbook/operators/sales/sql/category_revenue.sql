SELECT item_cat, sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(26, 2) AS revenue
FROM sales
GROUP BY item_cat
