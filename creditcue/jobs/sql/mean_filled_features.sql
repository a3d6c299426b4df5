-- The label month's rows with customer and product features, the column mean where missing.
WITH rates AS (
    SELECT customer_id, avg(label) AS purchase_rate
    FROM train_profile JOIN train_label USING (row_id)
    WHERE period BETWEEN '2015-01' AND '2016-02'
    GROUP BY customer_id
),
held AS (
    SELECT
        customer_id,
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
    WHERE period BETWEEN '2015-01' AND '2016-02'
    GROUP BY customer_id
)
SELECT
    row_id,
    customer_id,
    coalesce(purchase_rate, avg(purchase_rate) OVER (), 0) AS purchase_rate,
    coalesce(has_current, avg(has_current) OVER (), 0) AS has_current,
    coalesce(has_payroll, avg(has_payroll) OVER (), 0) AS has_payroll,
    coalesce(has_special_1, avg(has_special_1) OVER (), 0) AS has_special_1,
    coalesce(has_special_2, avg(has_special_2) OVER (), 0) AS has_special_2,
    coalesce(has_special_3, avg(has_special_3) OVER (), 0) AS has_special_3,
    coalesce(has_e_account, avg(has_e_account) OVER (), 0) AS has_e_account,
    coalesce(has_funds, avg(has_funds) OVER (), 0) AS has_funds,
    coalesce(has_tax, avg(has_tax) OVER (), 0) AS has_tax,
    coalesce(has_credit_card, avg(has_credit_card) OVER (), 0) AS has_credit_card,
    coalesce(has_securities, avg(has_securities) OVER (), 0) AS has_securities
FROM train_profile LEFT JOIN rates USING (customer_id) LEFT JOIN held USING (customer_id)
WHERE period = '2016-03'
