WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS own, count(DISTINCT order_id) OVER () AS total
    FROM basket_items
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets_both,
       baskets_both / a.total AS support,
       baskets_both / a.own AS confidence,
       confidence / (b.own / a.total) AS lift
FROM counted AS a JOIN counted AS b USING (order_id)
WHERE a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id, a.own, b.own, a.total
HAVING baskets_both >= 5
