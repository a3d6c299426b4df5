-- Predicted and actual purchase rate per month and score decile.
WITH used AS (
    SELECT * FROM campaign_scores
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY period ORDER BY score DESC, score_id) AS place,
        count(*) OVER (PARTITION BY period) AS n
    FROM used
),
deciles AS (
    SELECT
        period,
        (1 + 10 * (place - 1) // n)::INTEGER AS decile,
        count(*) AS n_rows,
        count(*) FILTER (label = 1) AS purchases,
        avg(score) AS mean_score,
        avg(label) AS purchase_rate
    FROM ranked
    GROUP BY period, decile
)
SELECT
    *,
    sum(purchases) OVER (PARTITION BY period ORDER BY decile)
        / nullif(sum(purchases) OVER (PARTITION BY period), 0) AS captured_share
FROM deciles
