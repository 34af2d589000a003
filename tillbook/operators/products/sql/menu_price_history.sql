SELECT item_id, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY item_id ORDER BY effective_at) AS valid_to,
       logged_price AS item_price, previous_price
FROM (
    SELECT *, lag(logged_price) OVER (PARTITION BY item_id ORDER BY effective_at) AS previous_price
    FROM price_entries
    QUALIFY logged_price IS DISTINCT FROM previous_price
)
