WITH monthly AS (
    SELECT item_cat, item_id, sale_month + INTERVAL 14 DAY AS mid_month, sum(quantity) AS units
    FROM dated_sales
    GROUP BY ALL
),
centred AS (
    SELECT item_cat, monthly.item_id,
           ln(units) - avg(ln(units)) OVER item AS y,
           ln(logged_price) - avg(ln(logged_price)) OVER item AS x,
           logged_price > min(logged_price) OVER item AS repriced
    FROM monthly
    ASOF JOIN price_entries ON monthly.item_id = price_entries.item_id AND mid_month >= effective_at
    WHERE logged_price > 0
    WINDOW item AS (PARTITION BY monthly.item_id)
)
SELECT item_cat, count(*) AS observations, count(DISTINCT item_id) AS item_count,
       CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY item_cat
