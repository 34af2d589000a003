SELECT order_id, min(sold_at) AS opened_at, max(sold_at) AS closed_at,
       arg_min(lines.cust_name, row_id) AS cust_name,
       count(*) AS line_count, sum(quantity)::BIGINT AS units,
       coalesce(sum(quantity * item_price), 0)::DECIMAL(26, 2) AS order_value,
       count(*) - count(item_price) AS unpriced_lines,
       coalesce(closed_at > opened_at + INTERVAL 24 HOUR, false) AS id_reused
FROM lines LEFT JOIN menu_items USING (item_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
