-- How often and how recently each account bought before the cutoff.
WITH accounts AS (
    SELECT
        customer_id,
        open_date,
        count(DISTINCT period) FILTER (period < '2016-03') AS n_months,
        count(DISTINCT period) FILTER (period < '2016-03' AND label = 1) AS n_purchase_months,
        max(period) FILTER (period < '2016-03' AND label = 1) AS last_purchase_period,
        date_diff('month', (last_purchase_period || '-01')::DATE, DATE '2016-03-01') AS gap
    FROM train_profile LEFT JOIN train_label USING (row_id)
    WHERE period BETWEEN '2015-01' AND '2016-03'
    GROUP BY customer_id, open_date
)
SELECT
    * EXCLUDE (gap),
    CASE
        WHEN gap IS NULL THEN 0
        WHEN gap <= 2 THEN gap
        WHEN gap <= 4 THEN 3
        WHEN gap <= 6 THEN 4
        ELSE 5
    END::INTEGER AS recency_bucket
FROM accounts
