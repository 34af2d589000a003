SELECT staff_id, week_start, min(duty_date) FILTER (so_far > 25) AS crossed_on,
       sum(listed_hours)::BIGINT AS total_worked_hours
FROM (
    SELECT *,
           sum(listed_hours) OVER (PARTITION BY staff_id, week_start ORDER BY duty_date) AS so_far
    FROM roster JOIN timed_shifts USING (shift_id) JOIN staff USING (staff_id)
    WHERE duty_date IS NOT NULL
)
GROUP BY staff_id, week_start
HAVING sum(listed_hours) > 25
