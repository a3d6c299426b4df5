-- One indicator per age interval.
WITH stripped AS (
    SELECT
        row_id,
        regexp_replace(age, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS age
    FROM train_profile
),
numbers AS (
    SELECT
        row_id,
        CASE WHEN regexp_full_match(age, '-?[0-9]+(\.[0-9]+)?') THEN age::DOUBLE END AS age
    FROM stripped
)
SELECT
    row_id,
    if(age >= 0 AND age < 18, 1, 0) AS age_0_18,
    if(age >= 18 AND age < 30, 1, 0) AS age_18_30,
    if(age >= 25 AND age < 45, 1, 0) AS age_25_45,
    if(age >= 45 AND age < 65, 1, 0) AS age_45_65,
    if(age >= 70 AND age < 100, 1, 0) AS age_70_100
FROM numbers
