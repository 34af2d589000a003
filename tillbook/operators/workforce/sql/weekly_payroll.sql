-- Cut each day at every start and end, and pay the pieces that lie within some duty.
WITH worked AS (
    SELECT * FROM roster JOIN timed_shifts USING (shift_id)
    WHERE duty_date IS NOT NULL AND real_end_sec IS NOT NULL
),
pieces AS (
    SELECT *, lead(cut, 1, cut) OVER (PARTITION BY staff_id, duty_date ORDER BY cut) AS next_cut
    FROM (
        SELECT DISTINCT staff_id, week_start, duty_date, unnest([start_sec, real_end_sec]) AS cut
        FROM worked
    )
),
daily AS (
    SELECT staff_id, week_start, duty_date,
           sum((next_cut - cut) * (EXISTS (
               FROM worked
               WHERE worked.staff_id = pieces.staff_id AND worked.duty_date = pieces.duty_date
                 AND start_sec <= cut AND next_cut <= real_end_sec
           ))::INT) // 60 AS day_minutes
    FROM pieces
    GROUP BY 1, 2, 3
)
SELECT staff_id, week_start, sum(day_minutes)::BIGINT AS worked_minutes,
       greatest(worked_minutes - 1500, 0) AS overtime_minutes,
       (sign(sal_per_hour) * ((worked_minutes * abs(sal_per_hour * 100)::BIGINT + 30) // 60) * 0.01)
           ::DECIMAL(18, 2) AS pay
FROM daily JOIN staff USING (staff_id)
GROUP BY staff_id, week_start, sal_per_hour
