-- Price changes by the level of relative volume.
SELECT symbol, CASE WHEN level > 2 THEN 'high' WHEN level < 0.5 THEN 'low' ELSE 'normal' END AS regime,
       count(*) AS bars, avg(price_change) AS mean_change, avg(abs(price_change)) AS mean_abs_change,
       avg(CAST(price_change > 0 AS INTEGER)) AS up_share
FROM (
    SELECT *, round(volume / volume_ma_spike, 9) AS level
    FROM {trailing_stats}
    WHERE volume_ma_spike > 0 AND price_change IS NOT NULL
)
GROUP BY ALL
