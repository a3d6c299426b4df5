-- The log loss of each fold, and the folds' unweighted mean.
WITH used AS (
    SELECT * FROM campaign_scores
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
folds AS (
    SELECT
        fold,
        count(*) AS n_rows,
        avg(-ln(CASE WHEN label = 1 THEN clipped ELSE 1 - clipped END)) AS log_loss
    FROM (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS clipped FROM used)
    WHERE fold IS NOT NULL
    GROUP BY fold
)
SELECT *, round(avg(log_loss) OVER (), 5) AS mean_log_loss FROM folds
