WITH orphans (table_name, column_name, missing_value) AS (
    SELECT 'order_lines', 'item_id', item_id FROM order_lines ANTI JOIN menu_items USING (item_id)
    UNION ALL
    SELECT 'recipes', 'recipe_id', recipe_id FROM recipes ANTI JOIN menu_items ON recipe_id = sku
    UNION ALL
    SELECT 'recipes', 'ing_id', ing_id FROM recipes ANTI JOIN ingredients USING (ing_id)
    UNION ALL
    SELECT 'inventory', 'ing_id', ing_id FROM inventory ANTI JOIN ingredients USING (ing_id)
    UNION ALL
    SELECT 'rota', 'staff_id', staff_id FROM rota ANTI JOIN staff USING (staff_id)
    UNION ALL
    SELECT 'rota', 'shift_id', shift_id FROM rota ANTI JOIN shifts USING (shift_id)
    UNION ALL
    SELECT 'assignments', 'staff_id', staff_id FROM assignments ANTI JOIN staff USING (staff_id)
    UNION ALL
    SELECT 'assignments', 'shift_id', shift_id FROM assignments ANTI JOIN shifts USING (shift_id)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
