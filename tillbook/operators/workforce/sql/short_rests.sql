WITH spans AS (
    SELECT DISTINCT staff_id, duty_date,
           duty_date + to_seconds(start_sec) AS starts_at,
           duty_date + to_seconds(real_end_sec) AS ends_at
    FROM roster JOIN timed_shifts USING (shift_id)
    WHERE real_end_sec > start_sec
)
SELECT staff_id, later.duty_date AS work_date,
       max(earlier.ends_at) AS off_duty_at,
       min(later.starts_at) AS on_duty_at,
       trunc(date_diff('second', off_duty_at, on_duty_at) / 60)::BIGINT AS rest_minutes
FROM spans AS later JOIN spans AS earlier USING (staff_id)
WHERE earlier.duty_date < later.duty_date
GROUP BY staff_id, later.duty_date
HAVING on_duty_at < off_duty_at + INTERVAL 11 HOUR
