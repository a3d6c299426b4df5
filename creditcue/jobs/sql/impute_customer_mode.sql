-- Gaps filled with the customer's most frequent value, else with that of the column so filled.
WITH history AS (
    SELECT
        row_id,
        customer_id,
        column_name,
        regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS code
    FROM train_profile UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        gender, relation_type, segment, join_channel, area_name
    ))
),
customer_modes AS (
    SELECT customer_id, column_name, code AS customer_mode
    FROM history
    WHERE code IS NOT NULL
    GROUP BY customer_id, column_name, code
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, column_name ORDER BY count(*) DESC, code DESC
    ) = 1
),
column_modes AS (
    SELECT column_name, coalesce(code, customer_mode) AS column_mode
    FROM history JOIN customer_modes USING (customer_id, column_name)
    GROUP BY column_name, column_mode
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_mode) = 1
),
cells AS (
    SELECT *, coalesce(code, customer_mode, column_mode) AS filled
    FROM history
    LEFT JOIN customer_modes USING (customer_id, column_name)
    LEFT JOIN column_modes USING (column_name)
)
SELECT
    row_id,
    customer_id,
    max(filled) FILTER (column_name = 'gender') AS gender,
    max(filled) FILTER (column_name = 'relation_type') AS relation_type,
    max(filled) FILTER (column_name = 'segment') AS segment,
    max(filled) FILTER (column_name = 'join_channel') AS join_channel,
    max(filled) FILTER (column_name = 'area_name') AS area_name,
    (count(customer_mode) FILTER (code IS NULL))::INTEGER AS n_from_customer,
    (count(column_mode) FILTER (customer_mode IS NULL))::INTEGER AS n_from_column
FROM cells
GROUP BY row_id, customer_id
