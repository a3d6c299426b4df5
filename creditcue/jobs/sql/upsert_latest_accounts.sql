-- Each account's latest snapshot once the test extract is merged into the training one.
WITH profiles AS (
    SELECT 'train' AS split, * FROM train_profile
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM test_profile
)
SELECT
    customer_id,
    open_date,
    split,
    row_id,
    period,
    segment,
    area_name,
    activity_index,
    CASE
        WHEN split = 'train' THEN 'kept'
        WHEN bool_or(split = 'train') OVER (PARTITION BY customer_id, open_date) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM profiles
QUALIFY row_number() OVER (
    PARTITION BY customer_id, open_date ORDER BY period DESC, split = 'test' DESC, row_id DESC
) = 1
