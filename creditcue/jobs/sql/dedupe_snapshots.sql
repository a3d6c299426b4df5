-- The last delivered version of every account-month.
SELECT
    customer_id,
    open_date,
    period,
    row_id,
    relation_type,
    segment,
    activity_index,
    count(*) OVER account_month AS n_versions
FROM train_profile
WINDOW account_month AS (PARTITION BY customer_id, open_date, period)
QUALIFY row_id = max(row_id) OVER account_month
