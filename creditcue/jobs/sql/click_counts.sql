-- Clicked and unclicked impressions per customer.
SELECT
    customer_id,
    count(*) FILTER (click > 0 AND NOT isnan(click)) AS clicks,
    count(*) FILTER (click < 1) AS no_clicks,
    clicks + no_clicks AS total
FROM offer_impressions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING total > 0
