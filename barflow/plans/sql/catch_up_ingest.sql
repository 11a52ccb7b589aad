-- The candles later than every candle on the earlier pages of their series.
WITH candles AS {decode_pages},
cursors AS (
    SELECT page_seq, max(max(timestamp)) OVER (
        PARTITION BY exchange, symbol, timeframe ORDER BY page_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM candles
    GROUP BY page_seq, exchange, symbol, timeframe
)
SELECT exchange, symbol, timeframe, timestamp, open, high, low, close, volume
FROM candles JOIN cursors USING (page_seq)
WHERE reached IS NULL OR timestamp > reached
QUALIFY row_number() OVER (PARTITION BY page_seq, timestamp ORDER BY pos) = 1
