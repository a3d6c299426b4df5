-- The channel and area purchase rates as of every cutoff.
WITH cutoffs AS (
    SELECT strftime(first_day, '%Y-%m') AS cutoff
    FROM generate_series(DATE '2015-02-01', DATE '2016-04-01', INTERVAL 1 MONTH) AS days(first_day)
),
labelled AS (SELECT * FROM train_profile LEFT JOIN train_label USING (row_id)),
cells AS (
    SELECT period, label, column_name, raw_value
    FROM labelled UNPIVOT (raw_value FOR column_name IN (
        join_channel, area_name
    ))
)
SELECT
    cutoff,
    column_name,
    regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS category,
    count(*) AS n_rows,
    count(*) FILTER (label = 1) AS purchases,
    purchases / n_rows AS rate
FROM cutoffs JOIN cells ON period >= '2015-01' AND period < cutoff
GROUP BY cutoff, column_name, category
