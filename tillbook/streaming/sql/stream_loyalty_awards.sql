SELECT DISTINCT ON (cust_name) *
FROM (
    SELECT cust_name, sale_date AS qualified_on, count(*) OVER customer AS lines_by_then,
           (dense_rank() OVER customer)::INT AS days_by_then
    FROM visits
    WINDOW customer AS (PARTITION BY cust_name ORDER BY sale_date)
)
WHERE lines_by_then >= 10 AND days_by_then >= 5
ORDER BY cust_name, qualified_on
