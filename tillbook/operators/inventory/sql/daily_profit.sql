WITH takings AS (
    SELECT sale_date AS business_date, sum(amount) AS taken,
           round(sum(quantity * unit_cost), 2) AS goods,
           sum(quantity) FILTER (unit_cost IS NULL) AS uncosted
    FROM dated_sales LEFT JOIN recipe_costs USING (sku)
    GROUP BY 1
),
labour AS (
    SELECT work_date AS business_date,
           sum((sal_per_hour * 100)::BIGINT * (real_end_sec - start_sec))::BIGINT AS cent_seconds,
           sign(cent_seconds) * ((abs(cent_seconds) + 1800) // 3600) * 0.01 AS wages,
           count(*) - count(sal_per_hour) AS unrated
    FROM (SELECT DISTINCT staff_id, work_date, shift_id FROM rota)
    JOIN timed_shifts USING (shift_id)
    JOIN staff USING (staff_id)
    WHERE work_date IS NOT NULL AND real_end_sec IS NOT NULL
    GROUP BY 1
)
SELECT business_date,
       coalesce(taken, 0)::DECIMAL(26, 2) AS revenue,
       coalesce(goods, 0)::DECIMAL(26, 2) AS ingredient_cost,
       coalesce(uncosted, 0)::BIGINT AS uncosted_units,
       coalesce(wages, 0)::DECIMAL(26, 2) AS wage_cost,
       coalesce(unrated, 0) AS unrated_duties,
       (revenue - ingredient_cost - wage_cost)::DECIMAL(26, 2) AS profit
FROM takings FULL JOIN labour USING (business_date)
