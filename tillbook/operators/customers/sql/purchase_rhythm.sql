WITH spaced AS (
    SELECT *, sale_date - lag(sale_date) OVER customer AS gap,
           sale_date - (row_number() OVER customer)::INT AS streak
    FROM (SELECT DISTINCT cust_name, sale_date FROM visits)
    WINDOW customer AS (PARTITION BY cust_name ORDER BY sale_date)
)
SELECT cust_name, count(*)::INT AS visit_days, min(sale_date) AS first_date,
       max(sale_date) AS last_date, median(gap)::DOUBLE AS median_gap_days,
       max(gap)::INT AS longest_gap_days, max(streak_days)::INT AS longest_streak_days
FROM (SELECT *, count(*) OVER (PARTITION BY cust_name, streak) AS streak_days FROM spaced)
GROUP BY cust_name
