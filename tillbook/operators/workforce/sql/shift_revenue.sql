SELECT work_date AS shift_date, shift_id, coalesce(sum(amount), 0)::DECIMAL(26, 2) AS revenue,
       headcount,
       (((revenue * 200)::BIGINT + headcount) // nullif(2 * headcount, 0) * 0.01)::DECIMAL(26, 2)
           AS revenue_per_head,
       (rank() OVER (ORDER BY coalesce(sum(amount), 0) DESC))::INT AS revenue_rank
FROM (SELECT work_date, shift_id, count(DISTINCT staff_id) AS headcount FROM rota GROUP BY ALL)
JOIN timed_shifts USING (shift_id)
LEFT JOIN dated_sales ON sale_date = work_date AND start_sec <= sale_sec AND sale_sec <= end_sec
WHERE work_date IS NOT NULL
GROUP BY work_date, shift_id, headcount
