-- Every spelling of the profile codes, with its clean category.
WITH profiles AS (
    SELECT 'train' AS split, * FROM train_profile
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM test_profile
),
cells AS (
    SELECT column_name, raw_value
    FROM profiles UNPIVOT (raw_value FOR column_name IN (
        customer_region, gender, relation_type, customer_type, residence, birthplace,
        join_channel, internal_rating, area_name, segment, staff_flag
    ))
)
SELECT
    column_name,
    raw_value,
    CASE
        WHEN column_name = 'customer_type' AND regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?')
            THEN rtrim(rtrim(bare::DECIMAL(38, 9)::VARCHAR, '0'), '.')
        WHEN column_name = 'staff_flag' AND bare = 'S' THEN 'A'
        ELSE bare
    END AS clean_value,
    count(*) AS n_rows
FROM (SELECT *, regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS bare FROM cells)
GROUP BY ALL
