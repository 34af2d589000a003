WITH stock AS (
    SELECT ing_id, sum(quantity::BIGINT * greatest(ing_weight, 0)) AS available
    FROM inventory JOIN ingredients USING (ing_id)
    GROUP BY ing_id
),
limits AS (
    SELECT recipe_id, ing_id, coalesce(max(available), 0) // sum(quantity) AS allowed
    FROM recipes LEFT JOIN stock USING (ing_id)
    GROUP BY recipe_id, ing_id
)
SELECT item_id, min(allowed)::BIGINT AS servings,
       first(ing_id ORDER BY allowed, ing_id) AS limiting_ing_id
FROM menu_items LEFT JOIN limits ON recipe_id = sku
GROUP BY item_id
