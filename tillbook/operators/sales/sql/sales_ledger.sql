WITH remaining AS (
    SELECT * FROM corrected_lines
    QUALIFY order_id IS NULL OR row_id = min(row_id) OVER (
        PARTITION BY order_id, created_at, item_id, quantity, cust_name, in_or_out
    )
),
staged AS (
    SELECT 1 AS stage_number, created_at, item_id, quantity FROM order_lines
    UNION ALL SELECT 2, created_at, item_id, quantity FROM corrected_lines
    UNION ALL SELECT unnest([3, 4, 5]), created_at, item_id, quantity FROM remaining
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND created_at NOT LIKE '0000%'
                THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(created_at, '\d\d/\d\d/\d{4} \d\d:\d\d')
                 AND created_at NOT LIKE '%/0000 %' AND stage_number >= 4
                THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END AS sold_at
    FROM staged LEFT JOIN menu_items USING (item_id)
),
valued AS (
    SELECT *,
           CASE WHEN stage_number = 5 AND item_price IS NOT NULL
                THEN coalesce(logged_price, item_price) ELSE item_price END AS price
    FROM timed
    ASOF LEFT JOIN price_entries ON timed.item_id = price_entries.item_id AND sold_at >= effective_at
)
SELECT stage_number,
       ['delivered', 'corrected', 'deduplicated', 'redated', 'repriced'][stage_number] AS stage,
       date_trunc('month', sold_at)::DATE AS month_start,
       count(*) AS line_count, sum(quantity)::BIGINT AS units,
       count(*) - count(price) AS unpriced_lines,
       coalesce(sum(quantity::DECIMAL(19, 0) * price), 0)::DECIMAL(26, 2) AS revenue
FROM valued
GROUP BY ALL
