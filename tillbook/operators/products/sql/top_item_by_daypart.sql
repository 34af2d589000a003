SELECT time_of_day, item_id, coalesce(max(menu_items.item_name), 'No Data') AS item_name,
       count(*) AS order_count
FROM lines
LEFT JOIN menu_items USING (item_id)
JOIN (VALUES ('Morning', 5, 11), ('Afternoon', 12, 16), ('Evening', 17, 20))
    AS dayparts (time_of_day, first_hour, last_hour)
    ON hour(sold_at) BETWEEN first_hour AND last_hour
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY time_of_day ORDER BY count(*) DESC, item_id NULLS FIRST) = 1
