-- Class balance and unlabelled rows per month; orphan labels fall under a null period.
SELECT
    period,
    count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label = 0) AS n_negative,
    count(train_label.row_id) FILTER (label IS NULL OR label NOT IN (0, 1)) AS n_unknown,
    count(*) FILTER (train_label.row_id IS NULL) AS n_unmatched,
    n_positive / nullif(n_positive + n_negative, 0) AS positive_share
FROM train_profile FULL JOIN train_label ON train_profile.row_id = train_label.row_id
GROUP BY period
