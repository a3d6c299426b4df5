-- Nulls, white space, markers and distinct values per extract, month and text column.
WITH profiles AS (
    SELECT 'train' AS split, * FROM train_profile
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM test_profile
),
cells AS (
    SELECT split, period, column_name, raw_value
    FROM profiles UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        age, account_age, customer_region, gender, relation_type, customer_type, residence,
        birthplace, join_channel, internal_rating, area_name, segment, staff_flag
    ))
)
SELECT
    split,
    period,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (raw_value IS NULL) AS n_null,
    count(*) FILTER (len(bare) < len(raw_value)) AS n_spaced,
    count(*) FILTER (bare = '') AS n_empty,
    count(*) FILTER (bare = 'NA') AS n_na,
    count(DISTINCT bare) AS n_distinct
FROM (SELECT *, regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS bare FROM cells)
GROUP BY split, period, column_name
