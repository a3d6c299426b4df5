-- The months of history behind each test account.
WITH accounts AS (
    SELECT customer_id, open_date, count(*) AS n_test_rows FROM test_profile GROUP BY ALL
),
history AS (SELECT * FROM train_profile WHERE period BETWEEN '2015-01' AND '2016-03'),
logs AS (
    SELECT customer_id, period FROM train_log WHERE period BETWEEN '2015-01' AND '2016-02'
    UNION ALL
    SELECT customer_id, coalesce(period, '2016-03') FROM test_log
),
covered AS (
    SELECT
        *,
        (
            SELECT count(DISTINCT period) FROM history
            WHERE history.customer_id = accounts.customer_id
                AND history.open_date IS NOT DISTINCT FROM accounts.open_date
        ) AS account_months,
        (SELECT count(DISTINCT period) FROM history WHERE customer_id = accounts.customer_id)
            AS customer_months,
        (SELECT count(DISTINCT period) FROM logs WHERE customer_id = accounts.customer_id)
            AS log_months
    FROM accounts
)
SELECT *, customer_months = 0 AND log_months = 0 AS is_cold FROM covered
