-- Every line is judged twice: under its exact spelling, and under its folded name.
WITH spelled AS (
    SELECT *, lower(strip_accents(cust_name)) AS customer FROM lines WHERE cust_name IS NOT NULL
),
judged AS (
    SELECT customer, unnest([cust_name, NULL]) AS spelling, sold_at, sale_date,
           date_trunc('week', make_date(year(sold_at), 1, 4))::DATE AS first_monday
    FROM spelled
),
listed AS (
    SELECT 'frequent' AS list_name, customer, spelling FROM judged
    GROUP BY customer, spelling, month(sold_at), floor((sale_date - first_monday) / 7),
             ceil(day(sold_at) / 7)
    HAVING count(*) >= 14
    UNION
    SELECT 'loyal', customer, spelling FROM judged GROUP BY customer, spelling
    HAVING count(*) >= 10 AND count(DISTINCT sale_date) >= 5
    UNION
    SELECT 'lapsed', customer, spelling FROM judged GROUP BY customer, spelling
    HAVING NOT coalesce(max(sold_at) > TIMESTAMP '2024-12-02', false)
),
people AS (
    SELECT customer, min(cust_name) AS first_spelling, count(*) AS line_count,
           count(DISTINCT cust_name) AS spellings
    FROM spelled GROUP BY customer
)
SELECT list_name, first_spelling AS cust_name, line_count, spellings,
       count(spelling) AS spellings_listed
FROM listed JOIN people USING (customer)
GROUP BY list_name, first_spelling, line_count, spellings
HAVING count(*) > count(spelling)
