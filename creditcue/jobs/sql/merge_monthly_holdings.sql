-- The last month in which each product was held, once the test log is merged in.
WITH logs AS (
    SELECT 'train' AS split, * FROM train_log
    UNION ALL BY NAME
    SELECT 'test' AS split, * REPLACE (coalesce(period, '2016-03') AS period) FROM test_log
),
held AS (
    SELECT
        customer_id,
        product,
        max(period) AS last_period,
        max(period) FILTER (split = 'train') AS stored_period
    FROM logs UNPIVOT (flag FOR product IN (
        has_current, has_payroll, has_special_1, has_special_2, has_special_3, has_e_account,
        has_funds, has_tax, has_credit_card, has_securities
    ))
    WHERE flag = 1 AND (split = 'test' OR period BETWEEN '2015-01' AND '2016-02')
    GROUP BY customer_id, product
)
SELECT
    customer_id,
    product,
    last_period,
    floor((DATE '2016-04-01' - (last_period || '-01')::DATE + 2) / 30)::INTEGER AS months_since,
    CASE
        WHEN stored_period IS NULL THEN 'inserted'
        WHEN stored_period < last_period THEN 'advanced'
        ELSE 'kept'
    END AS outcome
FROM held
