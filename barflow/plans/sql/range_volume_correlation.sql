-- The correlation of range and volume over 20 complete bars in which both vary.
SELECT symbol, timestamp,
       CASE WHEN count(span + volume) OVER twenty = 20
                 AND max(span) OVER twenty - min(span) OVER twenty > 1e-9 * max(span) OVER twenty
                 AND max(volume) OVER twenty - min(volume) OVER twenty > 1e-9 * max(abs(volume)) OVER twenty
            THEN corr(span, volume) OVER twenty END AS range_volume_corr_20
FROM (SELECT *, abs(high - low) AS span FROM {finite_bars})
WINDOW twenty AS (PARTITION BY symbol ORDER BY timestamp ROWS 19 PRECEDING)
