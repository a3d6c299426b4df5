-- A scorecard's monthly figures once every score has arrived.
WITH scores AS (
    SELECT
        *,
        label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score) AS used,
        least(greatest(score, 1e-15), 1 - 1e-15) AS clipped
    FROM campaign_scores
)
SELECT
    period,
    count(*) AS n_rows,
    count(*) FILTER (used) AS n_used,
    avg(score) FILTER (used) AS mean_score,
    avg(label) FILTER (used) AS purchase_rate,
    avg(-ln(CASE WHEN label = 1 THEN clipped ELSE 1 - clipped END)) FILTER (used) AS log_loss
FROM scores
GROUP BY period
