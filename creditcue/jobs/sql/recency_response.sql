-- The label month's purchase rate by product and recency bucket; -1 means never logged.
WITH cases AS (
    SELECT customer_id, label
    FROM train_profile JOIN train_label USING (row_id)
    WHERE period = '2016-03' AND label IN (0, 1)
),
case_products AS (
    SELECT *, unnest([
        'has_current', 'has_payroll', 'has_special_1', 'has_special_2', 'has_special_3',
        'has_e_account', 'has_funds', 'has_tax', 'has_credit_card', 'has_securities'
    ]) AS product
    FROM cases
),
held AS (
    SELECT customer_id, product, (max(period) FILTER (flag = 1) || '-01')::DATE AS last_held
    FROM train_log UNPIVOT INCLUDE NULLS (flag FOR product IN (
        has_current, has_payroll, has_special_1, has_special_2, has_special_3, has_e_account,
        has_funds, has_tax, has_credit_card, has_securities
    ))
    WHERE period BETWEEN '2015-01' AND '2016-02'
    GROUP BY customer_id, product
),
buckets AS (
    SELECT
        *,
        date_diff('month', last_held, DATE '2016-03-01') AS gap,
        CASE
            WHEN gap IS NULL THEN 0
            WHEN gap <= 2 THEN gap
            WHEN gap <= 4 THEN 3
            WHEN gap <= 6 THEN 4
            ELSE 5
        END::INTEGER AS logged_bucket
    FROM held
)
SELECT
    product,
    coalesce(logged_bucket, -1) AS bucket,
    count(*) AS n_rows,
    count(*) FILTER (label = 1) AS purchases,
    avg(label) AS purchase_rate
FROM case_products LEFT JOIN buckets USING (customer_id, product)
GROUP BY product, bucket
