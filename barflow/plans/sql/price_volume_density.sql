-- Pairs of neighbouring bars counted by their change of price and of volume.
SELECT CAST(least(greatest(floor((close / last_close - 1) * 2000), -20), 19) AS INTEGER) AS price_bin,
       CAST(least(greatest(floor((volume / last_volume - 1) * 4), -4), 19) AS INTEGER) AS volume_bin,
       count(*) AS bars, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT close, volume, lag(close) OVER series AS last_close, lag(volume) OVER series AS last_volume
    FROM {finite_bars}
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
)
WHERE close + volume IS NOT NULL AND last_close > 0 AND last_volume > 0
GROUP BY price_bin, volume_bin
