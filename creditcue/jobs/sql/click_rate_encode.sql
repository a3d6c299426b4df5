-- For each impression, its offer's click counts from earlier days.
WITH counted AS (
    SELECT
        impression_id,
        offer_code,
        offer_code IS NOT NULL AND shown_at IS NOT NULL AS placed,
        count(*) FILTER (click > 0 AND NOT isnan(click)) OVER earlier AS earlier_clicks,
        count(*) FILTER (click < 1) OVER earlier AS earlier_no_clicks
    FROM offer_impressions
    WINDOW earlier AS (
        PARTITION BY offer_code ORDER BY shown_at::DATE NULLS LAST
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    )
)
SELECT DISTINCT
    impression_id,
    offer_code,
    if(placed, earlier_clicks, 0) AS clicks,
    if(placed, earlier_no_clicks, 0) AS no_clicks,
    clicks / nullif(clicks + no_clicks, 0) AS click_rate
FROM counted
