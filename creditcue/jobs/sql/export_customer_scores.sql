-- Each customer's highest usable score per month.
SELECT period, customer_id, max(score) AS score
FROM campaign_scores
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
GROUP BY period, customer_id
