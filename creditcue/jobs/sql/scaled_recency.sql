-- Each core product's months since last held, scaled from 0 to 1 over all customers.
WITH held AS (
    SELECT customer_id, product, (max(period) FILTER (flag = 1) || '-01')::DATE AS last_held
    FROM train_log UNPIVOT INCLUDE NULLS (flag FOR product IN (
        has_current, has_payroll, has_special_1, has_special_2, has_special_3, has_e_account,
        has_funds, has_tax, has_credit_card, has_securities
    ))
    WHERE period BETWEEN '2015-01' AND '2016-02'
    GROUP BY customer_id, product
),
gaps AS (SELECT *, coalesce((DATE '2016-03-01' - last_held + 2) // 30, 0) AS gap FROM held),
scaled AS (
    SELECT
        *,
        gap - min(gap) OVER products AS above_lowest,
        max(gap) OVER products - min(gap) OVER products AS span,
        if(span = 0, 0, above_lowest / span) AS fraction
    FROM gaps
    WINDOW products AS (PARTITION BY product)
)
SELECT
    customer_id,
    max(fraction) FILTER (product = 'has_current') AS current_scaled,
    max(fraction) FILTER (product = 'has_payroll') AS payroll_scaled,
    max(fraction) FILTER (product = 'has_special_1') AS special_1_scaled,
    max(fraction) FILTER (product = 'has_special_2') AS special_2_scaled,
    max(fraction) FILTER (product = 'has_special_3') AS special_3_scaled,
    max(fraction) FILTER (product = 'has_e_account') AS e_account_scaled,
    max(fraction) FILTER (product = 'has_funds') AS funds_scaled,
    max(fraction) FILTER (product = 'has_tax') AS tax_scaled,
    max(fraction) FILTER (product = 'has_credit_card') AS credit_card_scaled,
    max(fraction) FILTER (product = 'has_securities') AS securities_scaled
FROM scaled
GROUP BY customer_id
