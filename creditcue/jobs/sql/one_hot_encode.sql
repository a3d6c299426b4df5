-- The slot of each row's categories in the vocabulary of the training extract.
WITH profiles AS (
    SELECT 'train' AS split, * FROM train_profile
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM test_profile
),
cells AS (
    SELECT split, row_id, column_name, raw_value
    FROM profiles UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        gender, relation_type, segment, staff_flag, join_channel, area_name
    ))
),
codes AS (
    SELECT *, regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS code FROM cells
),
vocabulary AS (
    SELECT
        column_name,
        code,
        row_number() OVER (
            ORDER BY list_position(
                ['gender', 'relation_type', 'segment', 'staff_flag', 'join_channel', 'area_name'],
                column_name
            ), code
        )::INTEGER - 1 AS slot
    FROM codes
    WHERE split = 'train' AND code IS NOT NULL
    GROUP BY column_name, code
)
SELECT
    split,
    row_id,
    max(slot) FILTER (column_name = 'gender') AS gender_slot,
    max(slot) FILTER (column_name = 'relation_type') AS relation_type_slot,
    max(slot) FILTER (column_name = 'segment') AS segment_slot,
    max(slot) FILTER (column_name = 'staff_flag') AS staff_flag_slot,
    max(slot) FILTER (column_name = 'join_channel') AS join_channel_slot,
    max(slot) FILTER (column_name = 'area_name') AS area_name_slot,
    (SELECT count(*) FROM vocabulary)::INTEGER AS n_slots
FROM codes LEFT JOIN vocabulary USING (column_name, code)
GROUP BY split, row_id
