SELECT fields[1]::BIGINT AS row_id,
       fields[2] AS order_id,
       CASE WHEN length(fields[3]) = 19 AND try_cast(fields[3] AS TIMESTAMP)::TEXT = fields[3]
            THEN try_cast(fields[3] AS TIMESTAMP) END AS created_at,
       fields[4] AS item_id,
       fields[5]::INT AS quantity,
       fields[6] AS cust_name,
       fields[7] AS in_or_out,
       record_id
FROM judged_records
WHERE target_table = 'order_lines' AND reason IS NULL
