SELECT midnight::DATE AS date, shift_id
FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar (midnight)
JOIN shifts ON lower(day_of_week) = lower(dayname(midnight))
EXCEPT
SELECT duty_date, shift_id FROM roster WHERE staff_id IS NOT NULL
