WITH folded AS (
    SELECT *,
           trim(regexp_replace(lower(strip_accents(cust_name)), ' +', ' ', 'g'), ' ')
               AS folded_name,
           count(*) OVER (PARTITION BY cust_name) AS spelling_lines
    FROM lines
)
SELECT folded_name, first(cust_name ORDER BY spelling_lines DESC, cust_name) AS display_name,
       count(DISTINCT cust_name) AS spellings, count(*) AS line_count,
       count(DISTINCT sale_date) AS order_days, line_count >= 10 AND order_days >= 5 AS loyal
FROM folded
WHERE folded_name <> ''
GROUP BY folded_name
