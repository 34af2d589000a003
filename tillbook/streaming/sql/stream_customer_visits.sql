WITH spaced AS (
    SELECT *,
           sold_at > lag(sold_at) OVER (PARTITION BY cust_name ORDER BY sold_at)
                     + INTERVAL 30 MINUTE
               AS after_gap
    FROM visits
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY cust_name ORDER BY sold_at) AS visit
    FROM spaced
)
SELECT cust_name, min(sold_at) AS visit_start, max(sold_at) AS visit_end, count(*) AS line_count,
       sum(quantity)::BIGINT AS units
FROM numbered
GROUP BY cust_name, visit
