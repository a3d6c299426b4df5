-- Both logs on their shared columns, with null flags as 0 and the test rows dated.
WITH logs AS (
    SELECT 'train' AS split, * FROM train_log
    UNION ALL BY NAME
    SELECT 'test' AS split, * REPLACE (coalesce(period, '2016-03') AS period) FROM test_log
)
SELECT
    split,
    customer_id,
    regexp_replace(period, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS period,
    coalesce(has_current, 0) AS has_current,
    coalesce(has_payroll, 0) AS has_payroll,
    coalesce(has_special_1, 0) AS has_special_1,
    coalesce(has_special_2, 0) AS has_special_2,
    coalesce(has_special_3, 0) AS has_special_3,
    coalesce(has_e_account, 0) AS has_e_account,
    coalesce(has_funds, 0) AS has_funds,
    coalesce(has_tax, 0) AS has_tax,
    coalesce(has_credit_card, 0) AS has_credit_card,
    coalesce(has_securities, 0) AS has_securities,
    coalesce(has_savings, 0) AS has_savings,
    coalesce(has_derivative, 0) AS has_derivative,
    coalesce(has_junior, 0) AS has_junior,
    coalesce(has_home, 0) AS has_home
FROM logs
