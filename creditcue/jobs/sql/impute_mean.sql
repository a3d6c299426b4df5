-- The two ages as numbers, with the column mean where they are missing.
WITH stripped AS (
    SELECT
        row_id,
        regexp_replace(age, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS age,
        regexp_replace(account_age, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS account_age
    FROM train_profile
),
numbers AS (
    SELECT
        row_id,
        CASE WHEN regexp_full_match(age, '-?[0-9]+(\.[0-9]+)?') THEN age::DOUBLE END AS age,
        CASE WHEN regexp_full_match(account_age, '-?[0-9]+(\.[0-9]+)?') THEN account_age::DOUBLE END
            AS account_age
    FROM stripped
)
SELECT
    row_id,
    coalesce(age, avg(age) OVER ()) AS age,
    coalesce(account_age, avg(account_age) OVER ()) AS account_age,
    numbers.age IS NULL AS age_missing,
    numbers.account_age IS NULL AS account_age_missing
FROM numbers
