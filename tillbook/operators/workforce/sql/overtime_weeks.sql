SELECT * FROM working_weeks WHERE total_worked_hours > 25
