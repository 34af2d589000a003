SELECT sale_date, count(*) AS line_count, sum(amount)::DECIMAL(26, 2) AS revenue,
       count(*) FILTER (uncovered) AS uncovered_lines,
       coalesce(sum(amount) FILTER (uncovered), 0)::DECIMAL(26, 2) AS uncovered_revenue
FROM (SELECT *, row_id NOT IN (SELECT row_id FROM credited_sales) AS uncovered FROM dated_sales)
GROUP BY sale_date
