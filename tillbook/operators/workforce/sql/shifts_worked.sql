SELECT staff_id, count(*) AS total_shifts_worked
FROM rota
WHERE work_date >= DATE '2024-01-01'
GROUP BY ALL
