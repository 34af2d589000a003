WITH opening AS (
    SELECT ing_id, ing_weight::BIGINT AS pack, (sum(quantity) * pack)::BIGINT AS opening_amount
    FROM inventory JOIN ingredients USING (ing_id)
    WHERE ing_weight > 0
    GROUP BY 1, 2
)
SELECT DISTINCT ON (ing_id)
       ing_id, opening_amount, sale_date AS low_on,
       (opening_amount - sum(used) OVER (PARTITION BY ing_id ORDER BY sale_date))::BIGINT
           AS amount_left
FROM ingredient_uses JOIN opening USING (ing_id)
QUALIFY amount_left < 5 * pack
ORDER BY ing_id, low_on
