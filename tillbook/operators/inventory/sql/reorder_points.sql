WITH daily AS (
    SELECT ing_id, ing_weight, sale_date, coalesce(sum(used), 0) AS amount
    FROM (SELECT *, DATE '2024-12-31' - unnest(range(56))::INT AS sale_date FROM ingredients)
    LEFT JOIN ingredient_uses USING (ing_id, sale_date)
    GROUP BY ALL
)
SELECT ing_id,
       coalesce(packs, 0)::BIGINT AS packs_in_stock,
       avg(amount) AS daily_mean,
       stddev_pop(amount) AS daily_deviation,
       -- 1.6448... deviations cover 95% of a normal distribution.
       CASE WHEN ing_weight > 0
            THEN ceil((7 * daily_mean + 1.6448536269514715 * sqrt(7) * daily_deviation)
                      / ing_weight)
       END::BIGINT AS reorder_packs,
       packs_in_stock < reorder_packs AS reorder_now
FROM daily
LEFT JOIN (SELECT ing_id, sum(quantity) AS packs FROM inventory GROUP BY ing_id) USING (ing_id)
GROUP BY ing_id, ing_weight, packs
