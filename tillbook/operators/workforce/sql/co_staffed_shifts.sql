SELECT * FROM crews WHERE employees_count > 1
