-- The customer features of three requests, of which the last repeats the first.
SELECT
    request_no,
    customer_id,
    (min(period) = '2016-03')::INTEGER AS is_new,
    coalesce(avg(label) FILTER (period < '2016-03'), 0) AS purchase_rate,
    request_no = 3 AS reused
FROM train_profile
LEFT JOIN train_label USING (row_id)
JOIN (VALUES (1, '2015-01'), (2, '2015-07'), (3, '2015-01')) AS requests(request_no, first_month)
    ON period BETWEEN first_month AND '2016-03'
GROUP BY request_no, customer_id
