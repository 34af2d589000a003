WITH items AS (
    SELECT item_cat, item_id, item_name, sum(quantity)::BIGINT AS units,
           (item_price - unit_cost)::DECIMAL(24, 6) AS unit_margin
    FROM sales JOIN recipe_costs USING (sku)
    WHERE unit_cost IS NOT NULL
    GROUP BY ALL
),
categories AS (
    SELECT item_cat, count(*) AS members, sum(units) AS sold, sum(units * unit_margin) AS earned
    FROM items
    GROUP BY item_cat
)
SELECT items.*,
       CASE WHEN 10 * units * members >= 7 * sold
            THEN CASE WHEN unit_margin * sold >= earned THEN 'star' ELSE 'workhorse' END
            ELSE CASE WHEN unit_margin * sold >= earned THEN 'puzzle' ELSE 'dog' END
       END AS role
FROM items JOIN categories USING (item_cat)
