-- Relations that all statements may use. DuckDB skips those that a statement does not name.
WITH lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND created_at NOT LIKE '0000%'
                THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS sold_at,
           sold_at::DATE AS sale_date,
           date_trunc('month', sold_at)::DATE AS sale_month,
           date_diff('second', sale_date::TIMESTAMP, sold_at) AS sale_sec,
           lower(in_or_out) AS mark
    FROM order_lines
),
visits AS (
    SELECT * FROM lines WHERE sold_at IS NOT NULL AND cust_name IS NOT NULL
),
sales AS (
    SELECT *, quantity::DECIMAL(19, 0) * item_price AS amount
    FROM lines JOIN menu_items USING (item_id)
),
dated_sales AS (
    SELECT * FROM sales WHERE sold_at IS NOT NULL
),
basket_items AS (
    SELECT DISTINCT order_id, item_id FROM sales WHERE order_id IS NOT NULL
),
timed_shifts AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN epoch(try_cast(start_time AS TIME))::INT END AS start_sec,
           CASE WHEN regexp_full_match(end_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN epoch(try_cast(end_time AS TIME))::INT END AS end_sec,
           end_sec + 86400 * (end_sec < start_sec)::INT AS real_end_sec,
           trunc((end_sec - start_sec) / 3600)::INT AS listed_hours
    FROM shifts
),
roster AS (
    SELECT *,
           CASE WHEN regexp_full_match(work_date, '\d{4}-\d\d-\d\d') AND work_date NOT LIKE '0000%'
                THEN try_strptime(work_date, '%Y-%m-%d')::DATE END AS duty_date,
           duty_date - dayofweek(duty_date)::INT AS week_start
    FROM assignments
),
working_weeks AS (
    SELECT staff_id, first_name, last_name, week_start,
           sum(listed_hours)::BIGINT AS total_worked_hours
    FROM roster JOIN timed_shifts USING (shift_id) JOIN staff USING (staff_id)
    GROUP BY ALL
),
crews AS (
    SELECT shift_id, work_date AS date, start_time, end_time,
           string_agg(full_name, ' | ' ORDER BY full_name) AS employees,
           count(*) AS employees_count
    FROM assignments
    JOIN shifts USING (shift_id)
    JOIN (SELECT staff_id, first_name || ' ' || last_name AS full_name FROM staff) USING (staff_id)
    GROUP BY shift_id, work_date, start_time, end_time
),
credited_sales AS (
    SELECT dated_sales.*, shift_id, staff_id
    FROM rota
    JOIN timed_shifts USING (shift_id)
    JOIN dated_sales ON sale_date = work_date AND start_sec <= sale_sec AND sale_sec <= end_sec
),
ingredient_uses AS (
    SELECT sale_date, ing_id, dated_sales.quantity::BIGINT * recipes.quantity AS used
    FROM dated_sales JOIN recipes ON recipe_id = sku
),
recipe_costs AS (
    SELECT recipe_id AS sku,
           CASE WHEN count(millionths) = count(*)
                THEN sum(millionths)::DECIMAL(24, 0) * 0.000001 END::DECIMAL(24, 6) AS unit_cost
    FROM (
        SELECT recipe_id,
               quantity * (ing_price * 1000000)::HUGEINT AS scaled,
               CASE WHEN ing_weight > 0
                    THEN sign(scaled) * ((2 * abs(scaled) + ing_weight) // (2 * ing_weight::BIGINT))
               END AS millionths
        FROM recipes LEFT JOIN ingredients USING (ing_id)
    )
    GROUP BY recipe_id
),
price_entries AS (
    SELECT item_id, effective_at, arg_max(item_price, price_id) AS logged_price
    FROM menu_prices
    WHERE item_price IS NOT NULL
    GROUP BY item_id, effective_at
),
deciding_changes AS (
    SELECT *
    FROM order_changes
    WHERE row_id IS NOT NULL
      AND (change_type = 'delete'
           OR (change_type = 'upsert' AND quantity > 0
               AND coalesce(length(item_id), 0) <= 10 AND coalesce(length(cust_name), 0) <= 50))
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected_lines AS (
    SELECT *, NULL::BIGINT AS last_change_id
    FROM order_lines ANTI JOIN deciding_changes USING (row_id)
    UNION ALL
    SELECT row_id, order_id, created_at, item_id, quantity, cust_name, in_or_out, change_id
    FROM deciding_changes
    WHERE change_type = 'upsert'
),
-- Each declared column in order; the first of a table is its key.
declared_columns (target_table, place, column_name, kind, required, minimum, max_length) AS (
    VALUES
    ('order_lines', 1, 'row_id', 'bigint', false, NULL, NULL),
    ('order_lines', 2, 'order_id', 'text', false, NULL, NULL),
    ('order_lines', 3, 'created_at', 'text', false, NULL, NULL),
    ('order_lines', 4, 'item_id', 'text', false, NULL, 10),
    ('order_lines', 5, 'quantity', 'int', true, 1, NULL),
    ('order_lines', 6, 'cust_name', 'text', false, NULL, 50),
    ('order_lines', 7, 'in_or_out', 'text', false, NULL, NULL),
    ('menu_items', 1, 'item_id', 'text', false, NULL, 10),
    ('menu_items', 2, 'sku', 'text', true, NULL, 20),
    ('menu_items', 3, 'item_name', 'text', true, NULL, 50),
    ('menu_items', 4, 'item_cat', 'text', true, NULL, 30),
    ('menu_items', 5, 'item_size', 'text', true, NULL, 10),
    ('menu_items', 6, 'item_price', 'decimal5', true, 0, NULL),
    ('recipes', 1, 'row_id', 'bigint', false, NULL, NULL),
    ('recipes', 2, 'recipe_id', 'text', true, NULL, 20),
    ('recipes', 3, 'ing_id', 'text', true, NULL, 20),
    ('recipes', 4, 'quantity', 'int', true, 1, NULL),
    ('ingredients', 1, 'ing_id', 'text', false, NULL, 10),
    ('ingredients', 2, 'ing_name', 'text', true, NULL, 100),
    ('ingredients', 3, 'ing_weight', 'int', true, NULL, NULL),
    ('ingredients', 4, 'ing_meas', 'text', false, NULL, 16),
    ('ingredients', 5, 'ing_price', 'decimal10', false, NULL, NULL),
    ('inventory', 1, 'inv_id', 'text', false, NULL, 10),
    ('inventory', 2, 'ing_id', 'text', true, NULL, 10),
    ('inventory', 3, 'quantity', 'int', true, 0, NULL),
    ('staff', 1, 'staff_id', 'text', false, NULL, 10),
    ('staff', 2, 'first_name', 'text', false, NULL, 50),
    ('staff', 3, 'last_name', 'text', false, NULL, 50),
    ('staff', 4, 'job_position', 'text', false, NULL, 50),
    ('staff', 5, 'sal_per_hour', 'decimal10', false, NULL, NULL),
    ('shifts', 1, 'shift_id', 'text', false, NULL, 10),
    ('shifts', 2, 'day_of_week', 'text', false, NULL, 10),
    ('shifts', 3, 'start_time', 'time', false, NULL, NULL),
    ('shifts', 4, 'end_time', 'time', false, NULL, NULL),
    ('rota', 1, 'row_id', 'bigint', false, NULL, NULL),
    ('rota', 2, 'rota_id', 'text', false, NULL, 10),
    ('rota', 3, 'work_date', 'date', false, NULL, NULL),
    ('rota', 4, 'shift_id', 'text', false, NULL, 10),
    ('rota', 5, 'staff_id', 'text', false, NULL, 10),
    ('assignments', 1, 'row_id', 'bigint', false, NULL, NULL),
    ('assignments', 2, 'rota_id', 'text', false, NULL, 10),
    ('assignments', 3, 'work_date', 'text', false, NULL, 10),
    ('assignments', 4, 'shift_id', 'text', false, NULL, 10),
    ('assignments', 5, 'staff_id', 'text', false, NULL, 10)
),
split_records AS (
    SELECT *,
           regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS written,
           array_to_string(written, ',') = csv_text AND len(written) = width AS well_formed
    FROM (SELECT DISTINCT * FROM import_records)
    LEFT JOIN (SELECT target_table, count(*) AS width FROM declared_columns GROUP BY 1)
        USING (target_table)
),
record_fields AS (
    SELECT record_id, declared_columns.*,
           nullif(CASE WHEN written[place] LIKE '"%' THEN replace(written[place][2:-2], '""', '"')
                       ELSE written[place] END, '') AS content,
           CASE WHEN regexp_full_match(content, '-?\d+') THEN content END AS whole,
           CASE WHEN regexp_full_match(content, '-?\d+(\.\d\d?)?') THEN content END AS fractional,
           CASE kind
               WHEN 'text' THEN content
               WHEN 'int' THEN try_cast(whole AS INT)::TEXT
               WHEN 'bigint' THEN try_cast(whole AS BIGINT)::TEXT
               WHEN 'decimal5' THEN try_cast(fractional AS DECIMAL(5, 2))::TEXT
               WHEN 'decimal10' THEN try_cast(fractional AS DECIMAL(10, 2))::TEXT
               WHEN 'date' THEN
                   CASE WHEN length(content) = 10 AND try_cast(content AS DATE)::TEXT = content
                        THEN content END
               WHEN 'time' THEN
                   CASE WHEN regexp_full_match(content, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                        THEN content END
           END AS parsed,
           try_cast(parsed AS DOUBLE) < minimum AS too_low,
           length(parsed) > max_length AS too_long
    FROM split_records JOIN declared_columns USING (target_table)
    WHERE well_formed
),
judged_records AS (
    SELECT record_id, target_table, file_name, csv_text, fields,
           CASE WHEN width IS NULL THEN 'unknown_table'
                WHEN NOT well_formed THEN 'malformed'
                WHEN fault IS NOT NULL THEN fault
                WHEN record_id > min(record_id) OVER (PARTITION BY target_table, fields[1], fault)
                THEN 'duplicate_key' END AS reason
    FROM split_records
    LEFT JOIN (
        SELECT record_id,
               list(parsed ORDER BY place) AS fields,
               CASE WHEN bool_or(content IS NOT NULL AND parsed IS NULL) THEN 'bad_type'
                    WHEN bool_or(content IS NULL AND (required OR place = 1)) THEN 'missing_value'
                    WHEN bool_or(too_low) THEN 'out_of_bounds'
                    WHEN bool_or(too_long) THEN 'too_long' END AS fault
        FROM record_fields
        GROUP BY record_id
    ) USING (record_id)
),
-- Every value of the nine declared tables as text.
cells AS (
    FROM (SELECT 'order_lines' AS table_name, COLUMNS(*)::TEXT FROM order_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL FROM (SELECT 'menu_items' AS table_name, COLUMNS(*)::TEXT FROM menu_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL FROM (SELECT 'recipes' AS table_name, COLUMNS(*)::TEXT FROM recipes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL FROM (SELECT 'ingredients' AS table_name, COLUMNS(*)::TEXT FROM ingredients)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL FROM (SELECT 'inventory' AS table_name, COLUMNS(*)::TEXT FROM inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL FROM (SELECT 'staff' AS table_name, COLUMNS(*)::TEXT FROM staff)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL FROM (SELECT 'shifts' AS table_name, COLUMNS(*)::TEXT FROM shifts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL FROM (SELECT 'rota' AS table_name, COLUMNS(*)::TEXT FROM rota)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    UNION ALL FROM (SELECT 'assignments' AS table_name, COLUMNS(*)::TEXT FROM assignments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
