-- Per product, the label month's purchase rate of past holders over that of all others.
WITH cases AS (
    SELECT customer_id, label
    FROM train_profile JOIN train_label USING (row_id)
    WHERE period = '2016-03' AND label IN (0, 1)
),
products AS (
    SELECT unnest([
        'has_current', 'has_payroll', 'has_special_1', 'has_special_2', 'has_special_3',
        'has_e_account', 'has_funds', 'has_tax', 'has_credit_card', 'has_securities',
        'has_savings', 'has_derivative', 'has_junior', 'has_home'
    ]) AS product
),
held AS (
    SELECT customer_id, product, (max(period) FILTER (flag = 1) || '-01')::DATE AS last_held
    FROM train_log UNPIVOT INCLUDE NULLS (flag FOR product IN (
        has_current, has_payroll, has_special_1, has_special_2, has_special_3, has_e_account,
        has_funds, has_tax, has_credit_card, has_securities, has_savings, has_derivative,
        has_junior, has_home
    ))
    WHERE period BETWEEN '2015-01' AND '2016-02'
    GROUP BY customer_id, product
)
SELECT
    products.product,
    count(label) FILTER (last_held IS NOT NULL) AS holder_rows,
    count(label) FILTER (last_held IS NOT NULL AND label = 1) AS holder_purchases,
    count(label) FILTER (last_held IS NULL) AS other_rows,
    count(label) FILTER (last_held IS NULL AND label = 1) AS other_purchases,
    (holder_purchases / nullif(holder_rows, 0)) / (nullif(other_purchases, 0) / other_rows) AS lift
FROM products
LEFT JOIN cases ON true
LEFT JOIN held ON held.customer_id = cases.customer_id AND held.product = products.product
GROUP BY products.product
