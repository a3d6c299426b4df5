-- What each snapshot's customer held in the month before.
WITH snapshots AS (
    SELECT
        row_id,
        customer_id,
        strftime((period || '-01')::DATE - INTERVAL 1 MONTH, '%Y-%m') AS log_period
    FROM train_profile
),
held AS (
    SELECT
        customer_id,
        period AS log_period,
        coalesce(max(has_current), 0) AS has_current,
        coalesce(max(has_payroll), 0) AS has_payroll,
        coalesce(max(has_special_1), 0) AS has_special_1,
        coalesce(max(has_special_2), 0) AS has_special_2,
        coalesce(max(has_special_3), 0) AS has_special_3,
        coalesce(max(has_e_account), 0) AS has_e_account,
        coalesce(max(has_funds), 0) AS has_funds,
        coalesce(max(has_tax), 0) AS has_tax,
        coalesce(max(has_credit_card), 0) AS has_credit_card,
        coalesce(max(has_securities), 0) AS has_securities
    FROM train_log
    GROUP BY customer_id, period
)
SELECT snapshots.*, held.customer_id IS NOT NULL AS logged, held.* EXCLUDE (customer_id, log_period)
FROM snapshots
LEFT JOIN held
    ON held.customer_id = snapshots.customer_id AND held.log_period = snapshots.log_period
