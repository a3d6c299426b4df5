-- Every product's holdings per customer, over the stored log and the good delivered log lines.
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
products AS (
    SELECT unnest([
        'has_current', 'has_payroll', 'has_special_1', 'has_special_2', 'has_special_3',
        'has_e_account', 'has_funds', 'has_tax', 'has_credit_card', 'has_securities',
        'has_savings', 'has_derivative', 'has_junior', 'has_home', 'has_legacy_plan'
    ]) AS product
),
cells AS (
    SELECT
        body.line_id,
        body.fields[list_position(head.fields, 'customer_id')] AS id,
        body.fields[list_position(head.fields, 'period')] AS period,
        product,
        body.fields[list_position(head.fields, product)] AS flag
    FROM parsed AS body JOIN parsed AS head USING (delivery_id), products
    WHERE body.row_no > 0 AND head.row_no = 0 AND len(body.fields) = len(head.fields)
),
stacked AS (
    SELECT try_cast(id AS BIGINT) AS customer_id, period, product, (flag = '1')::INTEGER AS flag
    FROM cells
    WHERE regexp_full_match(id, '[0-9]{1,18}')
        AND regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')
        AND line_id NOT IN (SELECT line_id FROM cells WHERE flag NOT IN ('', '0', '1'))
    UNION ALL
    SELECT customer_id, period, product, coalesce(flag, 0)
    FROM train_log UNPIVOT INCLUDE NULLS (flag FOR product IN (COLUMNS('^has_')))
),
held AS (
    SELECT customer_id, product, count(flag) AS n_rows, max(period) FILTER (flag = 1) AS last_held
    FROM stacked
    WHERE period BETWEEN '2015-01' AND '2016-02'
    GROUP BY customer_id, product
)
SELECT
    customer_id,
    product,
    n_rows,
    (last_held IS NOT NULL)::INTEGER AS held,
    CASE
        WHEN last_held IS NULL THEN 0
        WHEN last_held = '2016-02' THEN 1
        WHEN last_held = '2016-01' THEN 2
        WHEN last_held >= '2015-11' THEN 3
        WHEN last_held >= '2015-09' THEN 4
        ELSE 5
    END AS recency
FROM held
