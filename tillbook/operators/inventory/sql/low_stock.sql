SELECT ing_id, ing_name, ing_weight, ing_meas AS measurement, sum(quantity)::BIGINT AS quantity_left
FROM inventory JOIN ingredients USING (ing_id)
GROUP BY ALL
HAVING quantity_left < 5
