SELECT record_id, target_table, file_name, csv_text, reason
FROM judged_records
WHERE reason IS NOT NULL
