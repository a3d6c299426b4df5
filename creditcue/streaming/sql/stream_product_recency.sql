-- The last month in which each core product was held, once every row has arrived.
SELECT
    customer_id,
    max(period) AS last_period,
    max(period) FILTER (has_current = 1) AS current_last_held,
    max(period) FILTER (has_payroll = 1) AS payroll_last_held,
    max(period) FILTER (has_special_1 = 1) AS special_1_last_held,
    max(period) FILTER (has_special_2 = 1) AS special_2_last_held,
    max(period) FILTER (has_special_3 = 1) AS special_3_last_held,
    max(period) FILTER (has_e_account = 1) AS e_account_last_held,
    max(period) FILTER (has_funds = 1) AS funds_last_held,
    max(period) FILTER (has_tax = 1) AS tax_last_held,
    max(period) FILTER (has_credit_card = 1) AS credit_card_last_held,
    max(period) FILTER (has_securities = 1) AS securities_last_held
FROM train_log
WHERE period IS NOT NULL
GROUP BY customer_id
