WITH price_changes AS (
    SELECT *, lag(logged_price) OVER (PARTITION BY item_id ORDER BY effective_at) AS previous_price
    FROM price_entries
    QUALIFY logged_price IS DISTINCT FROM previous_price
),
cuts AS (
    SELECT item_id, effective_at::DATE AS cut_on, previous_price, logged_price AS item_price,
           lag(effective_at::DATE) OVER timeline AS changed_before,
           lead(effective_at::DATE) OVER timeline AS changed_after
    FROM price_changes
    WINDOW timeline AS (PARTITION BY item_id ORDER BY effective_at)
    QUALIFY logged_price < previous_price
),
comparisons AS (
    SELECT item_id, cut_on, previous_price, item_price, max(tried) AS weeks
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS tried FROM cuts)
    WHERE cut_on - 7 * tried > changed_before
      AND (changed_after IS NULL OR cut_on + 7 * tried < changed_after)
      AND cut_on - 7 * tried >= (SELECT min(sale_date) FROM lines)
      AND cut_on + 7 * tried <= (SELECT max(sale_date) FROM lines)
    GROUP BY ALL
),
totals AS (
    SELECT comparisons.*,
           coalesce(sum(quantity) FILTER (cut_on - sale_date BETWEEN 1 AND 7 * weeks), 0)::BIGINT
               AS units_before,
           coalesce(sum(quantity) FILTER (sale_date - cut_on BETWEEN 1 AND 7 * weeks), 0)::BIGINT
               AS units_after
    FROM comparisons LEFT JOIN lines USING (item_id)
    GROUP BY ALL
)
SELECT *, units_after / nullif(units_before, 0) - 1 AS uplift,
       (units_after * item_price - units_before * previous_price)::DECIMAL(26, 2) AS revenue_change
FROM totals
