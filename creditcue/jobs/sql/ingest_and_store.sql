-- The inventory of the five cleaned tables. Only the area needs cleaning to state it.
WITH profiles AS (
    SELECT 'train_profile' AS table_name, customer_id, period, area_name FROM train_profile
    UNION ALL
    SELECT 'test_profile', customer_id, period, area_name FROM test_profile
),
stripped AS (
    SELECT *, regexp_replace(area_name, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS area FROM profiles
),
customer_modes AS (
    SELECT customer_id, area AS customer_mode
    FROM stripped
    WHERE area IS NOT NULL
    GROUP BY customer_id, area
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, area DESC) = 1
),
filled AS (
    SELECT table_name, customer_id, period, coalesce(area, customer_mode) AS area
    FROM stripped LEFT JOIN customer_modes USING (customer_id)
),
column_mode AS (
    SELECT area FROM filled WHERE area IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
logs AS (
    SELECT 'train' AS split, * FROM train_log
    UNION ALL BY NAME
    SELECT 'test' AS split, * REPLACE (coalesce(period, '2016-03') AS period) FROM test_log
)
SELECT
    table_name,
    period,
    count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT coalesce(area, (SELECT area FROM column_mode))) AS n_areas,
    NULL::BIGINT AS n_ones
FROM filled
GROUP BY table_name, period
UNION ALL
SELECT
    split || '_log',
    period,
    count(*),
    count(DISTINCT customer_id),
    NULL,
    coalesce(sum(list_sum([
        has_current, has_payroll, has_special_1, has_special_2, has_special_3, has_e_account,
        has_funds, has_tax, has_credit_card, has_securities, has_savings, has_derivative,
        has_junior, has_home
    ])), 0)::BIGINT
FROM logs
GROUP BY split, period
UNION ALL
SELECT 'train_label', NULL, count(*), NULL, NULL, count(*) FILTER (label = 1) FROM train_label
