-- The purchase rate and odds of every profile code before the cutoff.
WITH labelled AS (
    SELECT * FROM train_profile JOIN train_label USING (row_id)
    WHERE period BETWEEN '2015-01' AND '2016-02' AND label IN (0, 1)
),
cells AS (
    SELECT label, column_name, raw_value
    FROM labelled UNPIVOT (raw_value FOR column_name IN (
        customer_region, gender, relation_type, customer_type, residence, birthplace,
        join_channel, internal_rating, area_name, segment, staff_flag
    ))
)
SELECT
    column_name,
    regexp_replace(raw_value, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS category,
    count(*) FILTER (label = 1) AS purchases,
    count(*) FILTER (label = 0) AS non_purchases,
    avg(label) AS purchase_rate,
    if(non_purchases = 0, 'infinity'::DOUBLE, purchases / non_purchases) AS odds
FROM cells
GROUP BY column_name, category
