-- The customers behind the 50,000 best-scored account rows.
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, score_id) AS place
    FROM campaign_scores
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT customer_id, max(score) AS score, min(place) AS best_rank, count(*) AS n_rows
FROM ranked
WHERE place <= 50000
GROUP BY customer_id
