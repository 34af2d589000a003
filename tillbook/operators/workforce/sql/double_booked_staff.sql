WITH worked AS (
    SELECT DISTINCT staff_id, duty_date, shift_id, start_sec, real_end_sec
    FROM roster JOIN timed_shifts USING (shift_id)
    WHERE real_end_sec IS NOT NULL
)
SELECT * EXCLUDE (shared), (shared // 60)::INT AS overlap_minutes
FROM (
    SELECT staff_id, duty_date AS date, a.shift_id AS shift_a, b.shift_id AS shift_b,
           least(a.real_end_sec, b.real_end_sec) - greatest(a.start_sec, b.start_sec) AS shared
    FROM worked AS a JOIN worked AS b USING (staff_id, duty_date)
)
WHERE shift_a < shift_b AND shared > 0
