-- Each customer's purchase rate once every snapshot and label has arrived.
SELECT
    customer_id,
    min(period) AS first_period,
    count(*) AS n_rows,
    count(label) AS labelled_rows,
    count(*) FILTER (label = 1) AS purchases,
    coalesce(avg(label), 0) AS purchase_rate
FROM train_profile LEFT JOIN train_label USING (row_id)
GROUP BY customer_id
