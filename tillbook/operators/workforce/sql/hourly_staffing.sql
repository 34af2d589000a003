WITH duty_hours AS (
    SELECT *, unnest(range(48)) AS clock
    FROM rota JOIN timed_shifts USING (shift_id)
    WHERE staff_id IS NOT NULL AND work_date IS NOT NULL AND real_end_sec IS NOT NULL
)
SELECT hour_start, count(DISTINCT staff_id) AS staff_on_duty, count(row_id) AS line_count,
       count(DISTINCT order_id) AS orders, orders / nullif(staff_on_duty, 0) AS orders_per_person
FROM (
    SELECT work_date + to_hours(clock) AS hour_start, staff_id
    FROM duty_hours
    WHERE least(real_end_sec, 3600 * (clock + 1)) > greatest(start_sec, 3600 * clock)
    UNION ALL BY NAME
    SELECT date_trunc('hour', sold_at) AS hour_start, row_id, order_id
    FROM lines
    WHERE sold_at IS NOT NULL
)
GROUP BY hour_start
