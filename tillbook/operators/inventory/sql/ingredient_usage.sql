SELECT sale_date, ing_id, ing_meas AS measurement, sum(used)::BIGINT AS amount_used,
       CASE WHEN ing_weight > 0 THEN amount_used / ing_weight END AS packs_used
FROM ingredient_uses JOIN ingredients USING (ing_id)
GROUP BY sale_date, ing_id, ing_meas, ing_weight
