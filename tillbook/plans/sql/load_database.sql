WITH converted (table_name, column_name, cell) AS (
    SELECT 'order_lines', 'created_at', sold_at::TEXT FROM lines
    UNION ALL SELECT 'order_lines', 'in_or_out', mark FROM lines
    UNION ALL SELECT 'assignments', 'work_date', duty_date::TEXT FROM roster
    UNION ALL SELECT 'shifts', 'start_time', start_sec::TEXT FROM timed_shifts
    UNION ALL SELECT 'shifts', 'end_time', end_sec::TEXT FROM timed_shifts
),
kept AS (
    SELECT * FROM converted
    UNION ALL
    SELECT * FROM cells ANTI JOIN converted USING (table_name, column_name)
)
SELECT target_table AS table_name, declared.column_name,
       count(kept.column_name) AS row_count,
       count(kept.column_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM declared_columns AS declared
LEFT JOIN kept ON kept.table_name = target_table AND kept.column_name = declared.column_name
GROUP BY target_table, declared.column_name
