WITH recent AS (
    SELECT cust_name FROM lines WHERE sold_at > TIMESTAMP '2024-12-02 00:00:00'
)
SELECT DISTINCT cust_name, NOT EXISTS (FROM recent WHERE cust_name IS NULL) AS confirmed
FROM lines ANTI JOIN recent USING (cust_name)
WHERE cust_name IS NOT NULL OR NOT EXISTS (FROM recent)
