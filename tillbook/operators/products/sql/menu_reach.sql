WITH RECURSIVE bought AS (
    SELECT DISTINCT cust_name, item_id FROM sales WHERE cust_name IS NOT NULL
),
tastes AS (SELECT cust_name, list(item_id) AS items FROM bought GROUP BY cust_name),
picks AS (
    SELECT []::VARCHAR[] AS picked, 0::BIGINT AS new_customers
    UNION ALL (
        SELECT list_append(picked, item_id), count(*) AS gain
        FROM picks, bought JOIN tastes USING (cust_name)
        WHERE len(picked) < 10 AND NOT list_has_any(items, picked)
        GROUP BY picked, item_id
        ORDER BY gain DESC, item_id LIMIT 1
    )
),
audiences AS (SELECT item_id, count(*) AS buyers FROM bought GROUP BY item_id)
SELECT len(picked)::INT AS pick_number, item_id, item_name, buyers, new_customers,
       (sum(new_customers) OVER (ORDER BY len(picked)))::BIGINT AS customers_reached,
       customers_reached / everybody AS reach_share
FROM picks JOIN audiences ON item_id = picked[-1] JOIN menu_items USING (item_id),
     (SELECT count(*) AS everybody FROM tastes)
