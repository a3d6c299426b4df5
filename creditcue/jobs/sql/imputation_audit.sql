-- Per code column, where its gaps would be filled from and how many customers are ambiguous.
WITH profiles AS (
    SELECT 'train' AS split, * FROM train_profile
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM test_profile
),
cells AS (
    SELECT customer_id, column_name, raw_value
    FROM profiles UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        customer_region, gender, relation_type, customer_type, residence, birthplace,
        join_channel, internal_rating, area_name, segment, staff_flag
    ))
),
stripped AS (
    SELECT *, regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS bare FROM cells
),
counts AS (
    SELECT
        customer_id,
        column_name,
        CASE
            WHEN column_name = 'customer_type' AND regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?')
                THEN rtrim(rtrim(bare::DECIMAL(38, 9)::VARCHAR, '0'), '.')
            ELSE bare
        END AS code,
        count(*) AS n
    FROM stripped
    GROUP BY ALL
),
customers AS (
    SELECT
        column_name,
        coalesce(list(n ORDER BY n DESC) FILTER (code IS NOT NULL), []) AS present,
        coalesce(sum(n) FILTER (code IS NULL), 0) AS gaps
    FROM counts
    GROUP BY customer_id, column_name
)
SELECT
    column_name,
    coalesce(sum(list_sum(present)), 0)::BIGINT AS n_present,
    sum(if(len(present) > 0, gaps, 0))::BIGINT AS n_from_customer,
    sum(if(len(present) = 0, gaps, 0))::BIGINT AS n_from_column,
    count(*) FILTER (len(present) > 1) AS n_mixed_customers,
    count(*) FILTER (present[1] = present[2]) AS n_tied_customers
FROM customers
GROUP BY column_name
