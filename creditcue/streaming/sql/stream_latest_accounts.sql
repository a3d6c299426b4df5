-- Each account's latest snapshot once every row has arrived.
SELECT
    customer_id,
    open_date,
    row_id,
    period,
    relation_type,
    segment,
    activity_index,
    count(*) OVER account AS n_rows
FROM train_profile
WINDOW account AS (PARTITION BY customer_id, open_date)
QUALIFY row_number() OVER (account ORDER BY period DESC, row_id DESC) = 1
