SELECT grouping(sale_year, item_cat, channel)::INT AS rolled_up, sale_year, item_cat, channel,
       sum(amount)::DECIMAL(26, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders,
       (((revenue * 200)::BIGINT + orders) // nullif(2 * orders, 0) * 0.01)::DECIMAL(26, 2)
           AS avg_order_value
FROM (
    SELECT *, year(sold_at)::INT AS sale_year,
           CASE WHEN mark IN ('in', 'out') THEN mark ELSE 'other' END AS channel
    FROM sales
)
GROUP BY CUBE (sale_year, item_cat, channel)
HAVING count(*) > 0
