-- The daily click rate of each placement once every impression has arrived.
SELECT
    shown_at::DATE AS shown_on,
    placement,
    count(DISTINCT impression_id) FILTER (click > 0) AS clicks,
    count(DISTINCT impression_id) FILTER (click < 1) AS no_clicks,
    clicks / (clicks + no_clicks) AS click_rate
FROM offer_impressions
WHERE shown_at IS NOT NULL AND placement IS NOT NULL AND NOT isnan(click)
GROUP BY shown_on, placement
