-- The n-th data line of each label file beside the n-th of its delivery's profile file.
WITH content AS (
    SELECT line_id, delivery_id, file_kind, regexp_replace(line_text, '\r$', '') AS line
    FROM delivery_lines
    WHERE file_kind IN ('profile', 'label')
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, file_kind ORDER BY line_id) - 1 AS row_no
    FROM content
    WHERE line <> ''
),
snapshots AS (SELECT * FROM numbered WHERE file_kind = 'profile' AND row_no > 0),
answers AS (SELECT * FROM numbered WHERE file_kind = 'label' AND row_no > 0)
SELECT
    delivery_id,
    row_no,
    snapshots.line_id AS profile_line_id,
    answers.line_id AS label_line_id,
    CASE answers.line WHEN '0' THEN 0 WHEN '1' THEN 1 END AS label,
    count(snapshots.line_id) OVER delivery = count(answers.line_id) OVER delivery AS aligned
FROM snapshots FULL JOIN answers USING (delivery_id, row_no)
WINDOW delivery AS (PARTITION BY delivery_id)
