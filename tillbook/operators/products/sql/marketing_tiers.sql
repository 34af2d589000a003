SELECT totals.*, marketing_recommendation
FROM (
    SELECT item_name, item_cat, sum(quantity)::BIGINT AS total_quantity_sold FROM sales GROUP BY ALL
) AS totals
ASOF JOIN (
    VALUES (30, 'Top Seller - Focus Marketing'),
           (20, 'Moderate Seller - Some Marketing'),
           (0, 'Low Seller - Little or No Marketing')
) AS tiers (fewest_units, marketing_recommendation) ON total_quantity_sold >= fewest_units
