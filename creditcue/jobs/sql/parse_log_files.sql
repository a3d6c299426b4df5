-- Every data line of the delivered log files, with its fields aligned by header name.
WITH content AS (
    SELECT line_id, delivery_id, file_kind, regexp_replace(line_text, '\r$', '') AS line
    FROM delivery_lines
    WHERE file_kind IN ('log')
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, file_kind ORDER BY line_id) - 1 AS row_no
    FROM content
    WHERE line <> ''
),
unmarked AS (
    SELECT * REPLACE (if(row_no = 0, regexp_replace(line, '^\x{FEFF}', ''), line) AS line)
    FROM numbered
),
parsed AS (
    SELECT
        line_id,
        delivery_id,
        row_no,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM unmarked
),
aligned AS (
    SELECT
        body.line_id,
        body.delivery_id,
        len(body.fields) = len(head.fields) AS well_shaped,
        body.fields[list_position(head.fields, 'customer_id')] AS id,
        nullif(body.fields[list_position(head.fields, 'period')], '') AS month_text,
        [body.fields[list_position(head.fields, flag)] FOR flag IN [
            'has_current', 'has_payroll', 'has_special_1', 'has_special_2', 'has_special_3',
            'has_e_account', 'has_funds', 'has_tax', 'has_credit_card', 'has_securities',
            'has_savings', 'has_derivative', 'has_junior', 'has_home'
        ]] AS flags
    FROM parsed AS body JOIN parsed AS head USING (delivery_id)
    WHERE body.row_no > 0 AND head.row_no = 0
),
judged AS (
    SELECT
        *,
        CASE
            WHEN well_shaped IS NOT TRUE THEN 'bad_shape'
            WHEN regexp_full_match(id, '[0-9]{1,18}')
                AND coalesce(regexp_full_match(month_text, '[0-9]{4}-(0[1-9]|1[0-2])'), true)
                AND list_has_all(['', '0', '1'], flags)
                THEN 'ok'
            ELSE 'bad_value'
        END AS status,
        CASE WHEN status = 'ok' THEN [(flag = '1')::INTEGER FOR flag IN flags] END AS good
    FROM aligned
)
SELECT
    line_id,
    delivery_id,
    status,
    CASE WHEN status = 'ok' THEN id::BIGINT END AS customer_id,
    CASE WHEN status = 'ok' THEN month_text END AS period,
    good[1] AS has_current,
    good[2] AS has_payroll,
    good[3] AS has_special_1,
    good[4] AS has_special_2,
    good[5] AS has_special_3,
    good[6] AS has_e_account,
    good[7] AS has_funds,
    good[8] AS has_tax,
    good[9] AS has_credit_card,
    good[10] AS has_securities,
    good[11] AS has_savings,
    good[12] AS has_derivative,
    good[13] AS has_junior,
    good[14] AS has_home
FROM judged
