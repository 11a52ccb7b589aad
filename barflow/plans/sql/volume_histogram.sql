-- Finite volumes counted in 50 bins of equal width.
SELECT symbol, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high, count(*) AS bars
FROM (
    SELECT symbol, min(volume) OVER series AS lo, max(volume) OVER series AS hi,
           CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor(50 * (volume - lo) / (hi - lo)), 49) END AS INTEGER) AS bin
    FROM bars WHERE isfinite(volume)
    WINDOW series AS (PARTITION BY symbol)
)
GROUP BY symbol, bin, lo, hi
