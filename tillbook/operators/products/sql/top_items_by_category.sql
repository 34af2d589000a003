SELECT item_cat, item_id, item_name, sum(quantity)::BIGINT AS units,
       sum(amount)::DECIMAL(26, 2) AS revenue,
       (row_number() OVER (PARTITION BY item_cat ORDER BY sum(quantity) DESC, item_id))::INT AS rank
FROM sales
GROUP BY 1, 2, 3
QUALIFY rank <= 5
