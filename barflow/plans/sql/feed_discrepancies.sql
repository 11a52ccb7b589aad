-- The values in which the last delivery of a candle differs from the stored bar.
SELECT symbol, timestamp, column_name, stored_value,
       CASE WHEN isfinite(delivered) THEN delivered END AS feed_value, arrival_seq
FROM (
    SELECT symbol, timestamp, arrival_seq, unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
           unnest([bar.open, bar.high, bar.low, bar.close, bar.volume]) AS stored_value,
           unnest([feed.open, feed.high, feed.low, feed.close, feed.volume]) AS delivered
    FROM {finite_bars} bar JOIN {stream_latest_candles} feed USING (symbol, timestamp)
)
WHERE stored_value IS DISTINCT FROM feed_value
