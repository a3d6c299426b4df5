-- The whole 30-day spans since each product was last held, or since the window began.
WITH held AS (
    SELECT customer_id, product, (max(period) FILTER (flag = 1) || '-01')::DATE AS last_held
    FROM train_log UNPIVOT INCLUDE NULLS (flag FOR product IN (
        has_current, has_payroll, has_special_1, has_special_2, has_special_3, has_e_account,
        has_funds, has_tax, has_credit_card, has_securities, has_savings, has_derivative,
        has_junior, has_home
    ))
    WHERE period BETWEEN '2015-01' AND '2016-02'
    GROUP BY customer_id, product
),
gaps AS (
    SELECT *, ((DATE '2016-03-01' - coalesce(last_held, DATE '2015-01-01')) // 30)::INTEGER AS gap
    FROM held
)
SELECT
    customer_id,
    max(gap) FILTER (product = 'has_current') AS current_months_since,
    max(gap) FILTER (product = 'has_payroll') AS payroll_months_since,
    max(gap) FILTER (product = 'has_special_1') AS special_1_months_since,
    max(gap) FILTER (product = 'has_special_2') AS special_2_months_since,
    max(gap) FILTER (product = 'has_special_3') AS special_3_months_since,
    max(gap) FILTER (product = 'has_e_account') AS e_account_months_since,
    max(gap) FILTER (product = 'has_funds') AS funds_months_since,
    max(gap) FILTER (product = 'has_tax') AS tax_months_since,
    max(gap) FILTER (product = 'has_credit_card') AS credit_card_months_since,
    max(gap) FILTER (product = 'has_securities') AS securities_months_since,
    max(gap) FILTER (product = 'has_savings') AS savings_months_since,
    max(gap) FILTER (product = 'has_derivative') AS derivative_months_since,
    max(gap) FILTER (product = 'has_junior') AS junior_months_since,
    max(gap) FILTER (product = 'has_home') AS home_months_since
FROM gaps
GROUP BY customer_id
