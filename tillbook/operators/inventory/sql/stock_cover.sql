WITH levels AS (
    SELECT ing_id, CASE WHEN ing_weight > 0 THEN ing_weight END AS pack,
           (SELECT coalesce(sum(quantity), 0) FROM inventory
            WHERE inventory.ing_id = ingredients.ing_id) AS packs,
           (SELECT coalesce(sum(used), 0) FROM ingredient_uses
            WHERE ingredient_uses.ing_id = ingredients.ing_id
              AND sale_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31') AS recent_use
    FROM ingredients
)
SELECT ing_id, packs::BIGINT AS packs_in_stock, recent_use::BIGINT AS used_30_days,
       30 * packs * pack / nullif(recent_use, 0) AS days_left,
       ceil(greatest(recent_use - packs * pack, 0) / pack)::BIGINT AS packs_to_order
FROM levels
