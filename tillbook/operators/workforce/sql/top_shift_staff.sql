SELECT shift_id, staff_id, work_date AS shift_date, total_shift_revenue
FROM rota
JOIN (
    SELECT shift_id, sale_date AS work_date, sum(amount)::DECIMAL(26, 2) AS total_shift_revenue
    FROM credited_sales
    GROUP BY 1, 2
    QUALIFY sum(amount) = max(sum(amount)) OVER ()
) USING (shift_id, work_date)
