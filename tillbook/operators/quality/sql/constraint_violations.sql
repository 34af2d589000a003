WITH tallies AS (
    SELECT target_table, column_name,
           count(*) - count(DISTINCT parsed) AS bad_keys,
           count(*) - count(parsed) AS missing,
           count(*) FILTER (too_low) AS low,
           count(*) FILTER (too_long) AS overlong
    FROM record_fields
    GROUP BY target_table, column_name
)
SELECT target_table AS table_name, column_name, rule, coalesce(broken, 0) AS violations
FROM declared_columns
LEFT JOIN tallies USING (target_table, column_name),
LATERAL (
    VALUES ('primary_key', place = 1, bad_keys),
           ('not_null', required, missing),
           ('check', minimum IS NOT NULL, low),
           ('length', max_length IS NOT NULL, overlong)
) AS rules (rule, applies, broken)
WHERE applies
UNION ALL
SELECT 'shifts', 'end_time', 'ends_before_start', count(*)
FROM judged_records
WHERE target_table = 'shifts' AND fields[4] < fields[3]
