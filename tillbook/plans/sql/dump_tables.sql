SELECT target_table AS table_name,
       count(cells.column_name) FILTER (place = 1) AS row_count,
       count(cells.column_name) - count(cell) AS null_cells,
       count(*) FILTER (cell = '') AS empty_cells,
       coalesce(sum(length(cell)) FILTER (kind IN ('text', 'time')), 0)::BIGINT AS text_length,
       0::BIGINT AS differing_rows
FROM declared_columns AS declared
LEFT JOIN cells ON cells.table_name = target_table AND cells.column_name = declared.column_name
GROUP BY target_table
