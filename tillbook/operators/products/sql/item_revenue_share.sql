WITH items AS (
    SELECT item_id, item_name, count(row_id) AS line_count,
           coalesce(sum(quantity * item_price), 0)::DECIMAL(26, 2) AS revenue
    FROM menu_items LEFT JOIN lines USING (item_id)
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS running,
           sum(revenue) OVER () AS total
    FROM items
    WINDOW ranking AS (ORDER BY revenue DESC, item_id)
)
SELECT item_id, item_name, revenue, place::INT AS revenue_rank,
       revenue / nullif(total, 0) AS revenue_share,
       running / nullif(total, 0) AS cumulative_share,
       CASE WHEN line_count = 0 THEN 'unsold'
            WHEN running - revenue < 0.80 * total THEN 'A'
            WHEN running - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
