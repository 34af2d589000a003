WITH RECURSIVE chains AS (
    SELECT order_id, item_id AS last_item, item_name AS item_chain, 1 AS chain_length FROM sales
    UNION ALL
    SELECT order_id, item_id, item_chain || '->' || item_name, chain_length + 1
    FROM chains JOIN sales USING (order_id)
    WHERE item_id > last_item AND chain_length < 3
)
SELECT item_chain, count(*) AS frequency, chain_length
FROM chains
WHERE chain_length > 1
GROUP BY ALL
