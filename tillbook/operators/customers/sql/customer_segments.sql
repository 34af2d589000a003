SELECT cust_name, count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(26, 2) AS spend,
       CASE WHEN orders >= 10 AND spend >= 150 THEN 'frequent_high'
            WHEN orders >= 10 THEN 'frequent_low'
            WHEN spend >= 150 THEN 'occasional_high'
            ELSE 'occasional_low' END AS segment
FROM sales
WHERE cust_name IS NOT NULL
GROUP BY cust_name
