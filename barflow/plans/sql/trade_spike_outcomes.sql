-- The volume spikes among the bars built from trades, and what followed them.
WITH bars AS {build_bars}
SELECT symbol, timestamp, volume, close, future_close, CAST(future_close > close AS BIGINT) AS target
FROM {trailing_stats}
WHERE volume_spike = 1 AND future_close IS NOT NULL
