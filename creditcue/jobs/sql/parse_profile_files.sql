-- Every data line of the delivered profile files, with its status and, if good, its fields.
WITH content AS (
    SELECT line_id, delivery_id, file_kind, regexp_replace(line_text, '\r$', '') AS line
    FROM delivery_lines
    WHERE file_kind IN ('profile')
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, file_kind ORDER BY line_id) - 1 AS row_no
    FROM content
    WHERE line <> ''
),
parsed AS (
    SELECT
        line_id,
        delivery_id,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM numbered
    WHERE row_no > 0
),
judged AS (
    SELECT
        line_id,
        delivery_id,
        CASE
            WHEN len(fields) IS DISTINCT FROM 23 THEN 'bad_shape'
            WHEN regexp_full_match(fields[1], '[0-9]{1,18}')
                AND regexp_full_match(fields[3], '[0-9]{4}-(0[1-9]|1[0-2])')
                AND (fields[2] = '' OR len(fields[2]) = 10
                    AND try_cast(fields[2] AS DATE)::VARCHAR = fields[2])
                THEN 'ok'
            ELSE 'bad_key'
        END AS status,
        CASE WHEN status = 'ok' THEN [nullif(field, '') FOR field IN fields] END AS good
    FROM parsed
)
SELECT
    line_id,
    delivery_id,
    status,
    good[1]::BIGINT AS customer_id,
    good[2]::DATE AS open_date,
    good[3] AS period,
    good[4] AS age,
    good[5] AS account_age,
    good[6] AS customer_region,
    good[7] AS gender,
    good[8] AS new_customer_index,
    good[9] AS customer_level,
    good[10] AS relation_type,
    good[11] AS customer_type,
    good[12] AS residence,
    good[13] AS birthplace,
    good[14] AS join_channel,
    good[15] AS internal_rating,
    good[16] AS area_name,
    good[17] AS segment,
    good[18] AS staff_flag,
    good[19] AS activity_index,
    good[20] AS address_type,
    good[21] AS area_code,
    good[22] AS spouse_index,
    good[23] AS last_active_date
FROM judged
