-- The accounts of the label month with their labels.
SELECT row_id, customer_id, open_date, label
FROM train_profile LEFT JOIN train_label USING (row_id)
WHERE period = '2016-03'
