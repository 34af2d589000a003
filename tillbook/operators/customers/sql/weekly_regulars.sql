WITH weeks AS (
    SELECT cust_name, date_trunc('week', sale_date)::DATE AS week_start,
           count(DISTINCT order_id) AS orders, count(DISTINCT sale_date)::INT AS order_days
    FROM visits
    GROUP BY 1, 2
    HAVING orders >= 14
),
starts AS (
    SELECT *, lag(week_start) OVER customer IS DISTINCT FROM week_start - 7 AS starts_run
    FROM weeks
    WINDOW customer AS (PARTITION BY cust_name ORDER BY week_start)
)
SELECT cust_name, week_start, orders, order_days,
       ((week_start - max(week_start) FILTER (starts_run) OVER customer) // 7 + 1)::INT
           AS weeks_running
FROM starts
WINDOW customer AS (PARTITION BY cust_name ORDER BY week_start)
