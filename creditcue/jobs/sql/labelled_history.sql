-- The labelled training window stacked on the unlabelled test extract.
SELECT
    'train' AS split, row_id, customer_id, open_date, period, label, remark, NULL AS mailing_wave
FROM train_profile LEFT JOIN train_label USING (row_id)
WHERE period BETWEEN '2015-01' AND '2016-03'
UNION ALL
SELECT 'test', row_id, customer_id, open_date, period, NULL, NULL, mailing_wave FROM test_profile
