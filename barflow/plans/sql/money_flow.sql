-- The running sum of money flow, and its share of volume over 20 bars.
SELECT symbol, timestamp, sum(flow) OVER series AS adl,
       CASE WHEN count(*) OVER twenty = 20 THEN sum(flow) OVER twenty / nullif(sum(volume) OVER twenty, 0) END AS cmf_20
FROM (
    SELECT *, CASE WHEN high = low THEN 0 ELSE volume * ((close - low) - (high - close)) / (high - low) END AS flow
    FROM {finite_bars}
    WHERE close BETWEEN low AND high AND volume >= 0
)
WINDOW series AS (PARTITION BY symbol ORDER BY timestamp), twenty AS (series ROWS 19 PRECEDING)
