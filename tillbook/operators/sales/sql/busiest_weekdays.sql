WITH hourly AS (
    SELECT *,
           (dayofweek(sold_at) + 1)::INT AS weekday,
           sum(amount) OVER (PARTITION BY dayofweek(sold_at), hour(sold_at)) AS hour_revenue
    FROM dated_sales
)
SELECT weekday, sum(amount)::DECIMAL(26, 2) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders,
       first(hour(sold_at) ORDER BY hour_revenue DESC, hour(sold_at))::INT AS peak_hour
FROM hourly
GROUP BY weekday
