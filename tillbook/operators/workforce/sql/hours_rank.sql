SELECT * EXCLUDE (week_start),
       (dense_rank() OVER (ORDER BY total_worked_hours DESC NULLS LAST))::INT
           AS rank_top_working_employees
FROM working_weeks
