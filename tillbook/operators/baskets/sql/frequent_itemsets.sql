WITH RECURSIVE holdings AS (
    SELECT order_id, [item_id] AS members, count(DISTINCT order_id) OVER () AS total
    FROM basket_items
    UNION ALL
    SELECT order_id, list_append(members, item_id), total
    FROM holdings JOIN basket_items USING (order_id)
    WHERE item_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, item_id) >= greatest(5, 0.001 * total)
)
SELECT array_to_string(members, ',') AS item_ids, len(members)::INT AS set_size,
       count(*) AS baskets, count(*) / total AS support
FROM holdings
WHERE len(members) > 1
GROUP BY members, total
