SELECT coalesce(label, 'Other') AS order_period, count(*) AS order_count
FROM lines
LEFT JOIN (VALUES ('Morning', 5, 10), ('Afternoon', 12, 15), ('Evening', 17, 19))
    AS dayparts (label, first_hour, last_hour) ON hour(sold_at) BETWEEN first_hour AND last_hour
GROUP BY 1
UNION ALL
SELECT 'Total', count(*) FROM lines
