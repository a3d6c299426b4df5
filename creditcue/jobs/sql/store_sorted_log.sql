-- Where each customer-month starts in the log sorted by customer and month.
WITH sorted AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, period NULLS LAST) AS place FROM train_log
)
SELECT customer_id, period, count(*) AS n_rows, min(place) AS first_position
FROM sorted
GROUP BY customer_id, period
