-- The buyers and non-buyers that each distinct score selects as a threshold.
WITH used AS (
    SELECT * FROM campaign_scores
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT DISTINCT
    score AS threshold,
    count(*) FILTER (label = 1) OVER (ORDER BY score DESC) AS true_positives,
    count(*) FILTER (label = 0) OVER (ORDER BY score DESC) AS false_positives,
    true_positives / nullif(count(*) FILTER (label = 1) OVER (), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (label = 0) OVER (), 0) AS fpr
FROM used
