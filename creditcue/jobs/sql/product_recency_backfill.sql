-- The recency buckets of the core products as of every cutoff.
WITH cutoffs AS (
    SELECT strftime(first_day, '%Y-%m') AS cutoff
    FROM generate_series(DATE '2015-02-01', DATE '2016-03-01', INTERVAL 1 MONTH) AS days(first_day)
),
flags AS (
    SELECT * FROM train_log UNPIVOT INCLUDE NULLS (flag FOR product IN (
        has_current, has_payroll, has_special_1, has_special_2, has_special_3, has_e_account,
        has_funds, has_tax, has_credit_card, has_securities
    ))
),
buckets AS (
    SELECT
        cutoff,
        customer_id,
        product,
        date_diff('month', (max(period) FILTER (flag = 1) || '-01')::DATE, (cutoff || '-01')::DATE)
            AS gap,
        CASE
            WHEN gap IS NULL THEN 0
            WHEN gap <= 2 THEN gap
            WHEN gap <= 4 THEN 3
            WHEN gap <= 6 THEN 4
            ELSE 5
        END::INTEGER AS bucket
    FROM cutoffs JOIN flags ON period >= '2015-01' AND period < cutoff
    GROUP BY cutoff, customer_id, product
)
SELECT
    cutoff,
    customer_id,
    max(bucket) FILTER (product = 'has_current') AS current_bucket,
    max(bucket) FILTER (product = 'has_payroll') AS payroll_bucket,
    max(bucket) FILTER (product = 'has_special_1') AS special_1_bucket,
    max(bucket) FILTER (product = 'has_special_2') AS special_2_bucket,
    max(bucket) FILTER (product = 'has_special_3') AS special_3_bucket,
    max(bucket) FILTER (product = 'has_e_account') AS e_account_bucket,
    max(bucket) FILTER (product = 'has_funds') AS funds_bucket,
    max(bucket) FILTER (product = 'has_tax') AS tax_bucket,
    max(bucket) FILTER (product = 'has_credit_card') AS credit_card_bucket,
    max(bucket) FILTER (product = 'has_securities') AS securities_bucket
FROM buckets
GROUP BY cutoff, customer_id
