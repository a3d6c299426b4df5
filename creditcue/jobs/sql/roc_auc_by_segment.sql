-- The area under the ROC curve per month and segment, from the rank sum of the buyers.
WITH used AS (
    SELECT * FROM campaign_scores
    WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
segmented AS (
    SELECT
        *,
        (
            SELECT regexp_replace(segment, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g')
            FROM train_profile AS snapshot
            WHERE snapshot.customer_id = used.customer_id
                AND snapshot.open_date IS NOT DISTINCT FROM used.open_date
                AND snapshot.period = used.period
            ORDER BY row_id DESC
            LIMIT 1
        ) AS segment
    FROM used
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY period, segment ORDER BY score)
            + (count(*) OVER (PARTITION BY period, segment, score) - 1) / 2 AS mid_rank
    FROM segmented
)
SELECT
    period,
    segment,
    count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative,
    (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY period, segment
