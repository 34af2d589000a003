SELECT * FROM working_weeks
