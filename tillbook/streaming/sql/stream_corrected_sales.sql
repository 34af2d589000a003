SELECT try_cast(created_at AS TIMESTAMP)::DATE AS sale_date, item_cat, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(quantity * item_price)::DECIMAL(26, 2) AS revenue
FROM corrected_lines JOIN menu_items USING (item_id)
WHERE length(created_at) = 19 AND try_cast(created_at AS TIMESTAMP)::TEXT = created_at
GROUP BY 1, 2
