-- The customer features with each of the customer's months as the cutoff.
WITH used AS (
    SELECT customer_id, period, label
    FROM train_profile LEFT JOIN train_label USING (row_id)
    WHERE period BETWEEN '2015-01' AND '2016-03'
),
cutoffs AS (SELECT DISTINCT period AS cutoff, customer_id FROM used)
SELECT
    cutoff,
    cutoffs.customer_id,
    (count(period) = 0)::INTEGER AS is_new,
    count(label) AS labelled_rows,
    count(*) FILTER (label = 1) AS purchases,
    coalesce(avg(label), 0) AS purchase_rate
FROM cutoffs LEFT JOIN used ON used.customer_id = cutoffs.customer_id AND period < cutoff
GROUP BY cutoff, cutoffs.customer_id
