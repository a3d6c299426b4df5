-- The purchase rates that each test row's channel and area had in the training window.
WITH history AS (
    SELECT
        regexp_replace(join_channel, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS join_channel,
        regexp_replace(area_name, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS area_name,
        if(label = 1, 1, 0) AS bought
    FROM train_profile LEFT JOIN train_label USING (row_id)
    WHERE period BETWEEN '2015-01' AND '2016-03'
),
test AS (
    SELECT
        row_id,
        regexp_replace(join_channel, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS join_channel,
        regexp_replace(area_name, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS area_name
    FROM test_profile
)
SELECT
    *,
    (SELECT avg(bought) FROM history WHERE join_channel = test.join_channel) AS join_channel_rate,
    (SELECT avg(bought) FROM history WHERE area_name = test.area_name) AS area_name_rate
FROM test
