SELECT work_date, shift_id, staff_id,
       count(*) FILTER (from_rota) AS rota_rows,
       count(*) FILTER (NOT from_rota) AS assignment_rows,
       CASE WHEN assignment_rows = 0 THEN 'only_rota'
            WHEN rota_rows = 0 THEN 'only_assignments'
            ELSE 'count_differs' END AS status
FROM (
    SELECT work_date, shift_id, staff_id, true AS from_rota FROM rota
    UNION ALL
    SELECT duty_date, shift_id, staff_id, false FROM roster
)
GROUP BY work_date, shift_id, staff_id
HAVING rota_rows <> assignment_rows
