WITH tallied AS (
    SELECT *,
           sum(quantity) OVER (PARTITION BY cust_name, item_name) AS product_units,
           sum(quantity) OVER (PARTITION BY cust_name, item_cat) AS category_units,
           count(sold_at) OVER (PARTITION BY cust_name, hour(sold_at)) AS hour_lines
    FROM sales
    WHERE cust_name IS NOT NULL
)
SELECT cust_name,
       first(item_name ORDER BY product_units DESC, item_name) AS favourite_product,
       first(item_cat ORDER BY category_units DESC, item_cat) AS favourite_category,
       first(hour(sold_at) ORDER BY hour_lines DESC, hour(sold_at))::INT AS usual_hour,
       avg((mark = 'out')::INT) FILTER (mark IN ('in', 'out')) AS takeaway_share
FROM tallied
GROUP BY cust_name
