-- Click counts, rates and odds per offer.
SELECT
    offer_code,
    count(*) FILTER (click > 0 AND NOT isnan(click)) AS clicks,
    count(*) FILTER (click < 1) AS no_clicks,
    clicks + no_clicks AS total,
    clicks / total AS click_rate,
    no_clicks / total AS no_click_rate,
    if(no_clicks = 0, 'infinity'::DOUBLE, click_rate / no_click_rate) AS odds
FROM offer_impressions
WHERE offer_code IS NOT NULL
GROUP BY offer_code
HAVING total > 0
