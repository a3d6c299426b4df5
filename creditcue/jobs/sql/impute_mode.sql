-- Gaps filled with the column's most frequent value; the smallest wins a tie.
WITH stripped AS (
    SELECT
        row_id,
        regexp_replace(gender, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS gender,
        regexp_replace(segment, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS segment,
        regexp_replace(join_channel, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS join_channel,
        regexp_replace(area_name, '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS area_name,
        customer_level
    FROM train_profile
),
filled AS (
    SELECT
        row_id,
        coalesce(gender, (
            SELECT gender FROM stripped GROUP BY 1 ORDER BY count(gender) DESC, 1
            LIMIT 1
        )) AS gender,
        coalesce(segment, (
            SELECT segment FROM stripped GROUP BY 1 ORDER BY count(segment) DESC, 1
            LIMIT 1
        )) AS segment,
        coalesce(join_channel, (
            SELECT join_channel FROM stripped GROUP BY 1 ORDER BY count(join_channel) DESC, 1
            LIMIT 1
        )) AS join_channel,
        coalesce(area_name, (
            SELECT area_name FROM stripped GROUP BY 1 ORDER BY count(area_name) DESC, 1
            LIMIT 1
        )) AS area_name,
        coalesce(customer_level, (
            SELECT customer_level FROM stripped GROUP BY 1 ORDER BY count(customer_level) DESC, 1
            LIMIT 1
        )) AS customer_level
    FROM stripped
)
SELECT
    filled.*,
    (stripped.gender IS DISTINCT FROM filled.gender)::INTEGER +
        (stripped.segment IS DISTINCT FROM filled.segment)::INTEGER +
        (stripped.join_channel IS DISTINCT FROM filled.join_channel)::INTEGER +
        (stripped.area_name IS DISTINCT FROM filled.area_name)::INTEGER +
        (stripped.customer_level IS DISTINCT FROM filled.customer_level)::INTEGER AS n_filled
FROM filled JOIN stripped USING (row_id)
