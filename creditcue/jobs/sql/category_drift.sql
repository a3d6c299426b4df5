-- Each code's rows and share in the train and the test extract.
WITH profiles AS (
    SELECT 'train' AS split, * FROM train_profile
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM test_profile
),
cells AS (
    SELECT split, column_name, raw_value
    FROM profiles UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        customer_region, gender, relation_type, customer_type, residence, birthplace,
        join_channel, internal_rating, area_name, segment, staff_flag
    ))
)
SELECT
    column_name,
    regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS category,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    train_rows / (SELECT nullif(count(*), 0) FROM train_profile) AS train_share,
    test_rows / (SELECT nullif(count(*), 0) FROM test_profile) AS test_share,
    CASE WHEN train_rows = 0 THEN 'unseen' WHEN test_rows = 0 THEN 'gone' ELSE 'shared' END
        AS status
FROM cells
GROUP BY column_name, category
