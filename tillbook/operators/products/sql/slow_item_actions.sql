WITH totals AS (
    SELECT item_name, item_id, sum(quantity)::BIGINT AS units,
           sum(amount)::DECIMAL(26, 2) AS revenue
    FROM sales
    GROUP BY 1, 2
)
SELECT DISTINCT ON (item_id)
       item_name, item_id, units AS quantity_sold, revenue AS revenue_contribution,
       status_recommendation, reason
FROM totals,
LATERAL (
    VALUES (1, units < 5, 'Removal', 'Very Low Sales'),
           (2, units <= 10 AND revenue > 40, 'Discount', 'High Price Items'),
           (3, units >= 10 AND units <= 15, 'Discount', 'Medium Sales'),
           (4, units > 15, 'Keep', 'High Sales'),
           (5, true, NULL, 'Unknown')
) AS rules (precedence, applies, status_recommendation, reason)
WHERE applies
ORDER BY item_id, precedence
