WITH recovered AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_at, '\d\d/\d\d/\d{4} \d\d:\d\d')
                 AND created_at NOT LIKE '%/0000 %'
                THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END AS day_first
    FROM lines
)
SELECT row_id, order_id, coalesce(sold_at, day_first) AS created_at, item_id, quantity, cust_name,
       mark AS in_or_out,
       CASE WHEN sold_at IS NOT NULL THEN 'standard'
            WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN coalesce(recovered.created_at, '') = '' THEN 'missing'
            ELSE 'unreadable' END AS time_status,
       date_trunc('month', coalesce(sold_at, day_first))::DATE AS sale_month
FROM recovered
