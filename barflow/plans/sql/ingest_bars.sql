-- The first copy of each candle on any page.
SELECT exchange, symbol, timeframe, replace(symbol, '/', '_') || '_' || timeframe AS series_name,
       timestamp, open, high, low, close, volume
FROM {decode_pages}
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, timeframe, timestamp ORDER BY page_seq, pos) = 1
