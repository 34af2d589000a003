WITH runs AS (
    SELECT order_id,
           list(item_name) OVER (
               PARTITION BY order_id ORDER BY row_id ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
           ) AS ahead,
           unnest([2, 3]) AS chain_length
    FROM sales
    WHERE order_id IS NOT NULL
)
SELECT array_to_string(ahead[:chain_length], '->') AS item_chain, chain_length,
       count(*) AS frequency, count(DISTINCT order_id) AS orders
FROM runs
WHERE len(ahead) >= chain_length
GROUP BY 1, 2
