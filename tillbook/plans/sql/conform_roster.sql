WITH recovered AS (
    SELECT *,
           CASE WHEN regexp_full_match(work_date, '\d\d/\d\d/\d{4}') AND work_date NOT LIKE '%0000'
                THEN try_strptime(work_date, '%d/%m/%Y') ELSE duty_date::TIMESTAMP END AS midnight
    FROM roster
)
SELECT row_id, rota_id, midnight::DATE AS work_date, shift_id, staff_id, start_sec, end_sec,
       midnight + to_seconds(start_sec) AS starts_at,
       midnight + to_seconds(coalesce(real_end_sec, end_sec)) AS ends_at
FROM recovered LEFT JOIN timed_shifts USING (shift_id)
