-- The area under the ROC curve per month over customers, from the rank sum of the buyers.
WITH used AS (
    SELECT * FROM campaign_scores
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
customers AS (
    SELECT period, max(score) AS score, max(label) AS label FROM used GROUP BY period, customer_id
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY period ORDER BY score)
            + (count(*) OVER (PARTITION BY period, score) - 1) / 2 AS mid_rank
    FROM customers
)
SELECT
    period,
    count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative,
    (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY period
