-- The summary of the cleaned log table once every row has arrived.
WITH logs AS (
    SELECT 'train' AS split, * FROM train_log
    UNION ALL BY NAME
    SELECT 'test' AS split, * REPLACE (coalesce(period, '2016-03') AS period) FROM test_log
)
SELECT
    split,
    period,
    count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(list_sum([
        has_current, has_payroll, has_special_1, has_special_2, has_special_3, has_e_account,
        has_funds, has_tax, has_credit_card, has_securities, has_savings, has_derivative,
        has_junior, has_home
    ])), 0)::BIGINT AS n_held,
    14 * n_rows - n_held AS n_not_held
FROM logs
GROUP BY split, period
