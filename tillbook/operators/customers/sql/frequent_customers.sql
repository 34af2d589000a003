-- Week 1 starts on the Monday of the week that holds 4 January.
WITH placed AS (
    SELECT *, date_trunc('week', make_date(year(sold_at), 1, 4))::DATE AS first_monday FROM lines
)
SELECT cust_name, month(sold_at)::INT AS month,
       (floor((sale_date - first_monday) / 7) + 1)::INT AS week_of_year,
       ceil(day(sold_at) / 7)::INT AS week_of_month,
       count(*) AS total_orders
FROM placed
GROUP BY ALL
HAVING total_orders >= 14
