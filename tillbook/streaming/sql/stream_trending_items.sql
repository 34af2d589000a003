SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY sum(quantity) DESC, item_id))::INT
           AS rank,
       item_id, item_name, sum(quantity)::BIGINT AS units
FROM (SELECT *, sale_date + unnest(range(7))::INT AS window_end FROM dated_sales)
GROUP BY window_end, item_id, item_name
QUALIFY rank <= 5
