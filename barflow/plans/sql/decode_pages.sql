-- Every usable candle of every readable page.
SELECT page_seq, pos, exchange, symbol, timeframe, epoch_ms(CAST(candle[1] AS BIGINT)) AS timestamp,
       candle[2] AS open, candle[3] AS high, candle[4] AS low, candle[5] AS close, candle[6] AS volume
FROM (
    SELECT page_seq, exchange, symbol, timeframe,
           CAST(unnest(range(len(candles))) AS INTEGER) AS pos, unnest(candles) AS candle
    FROM {parsed_pages}
)
WHERE len(candle) = 6 AND candle[1] IS NOT NULL
