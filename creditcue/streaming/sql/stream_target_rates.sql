-- The channel and area purchase rates once every snapshot has arrived.
WITH labelled AS (SELECT * FROM train_profile LEFT JOIN train_label USING (row_id)),
cells AS (
    SELECT label, column_name, raw_value
    FROM labelled UNPIVOT (raw_value FOR column_name IN (
        join_channel, area_name
    ))
)
SELECT
    column_name,
    regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS category,
    count(*) AS n_rows,
    count(*) FILTER (label = 1) AS purchases,
    purchases / n_rows AS rate
FROM cells
GROUP BY column_name, category
