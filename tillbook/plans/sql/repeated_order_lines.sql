SELECT row_id,
       min(row_id) OVER (
           PARTITION BY order_id, created_at, item_id, quantity, cust_name, in_or_out
       ) AS kept_row_id,
       order_id, item_id, quantity
FROM order_lines
WHERE order_id IS NOT NULL
QUALIFY row_id > kept_row_id
