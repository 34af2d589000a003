WITH loads AS (
    SELECT staff_id, first_name, sign(sum(trunc((end_sec - start_sec) / 60)) - 1500) AS side
    FROM roster JOIN timed_shifts USING (shift_id) JOIN staff USING (staff_id)
    GROUP BY ALL
)
SELECT above.staff_id AS overworked_id, above.first_name AS overworked_firstname,
       below.staff_id AS underworked_id, below.first_name AS underworked_firstname,
       'Consider Shift reallocation' AS suggestion
FROM loads AS above JOIN loads AS below ON above.side = -below.side
WHERE above.side = 1
