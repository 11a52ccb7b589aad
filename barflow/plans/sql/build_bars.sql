-- One-minute bars of the distinct, valid trades.
SELECT symbol, date_trunc('minute', executed) AS timestamp,
       first(price ORDER BY executed, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY executed, trade_id) AS close, sum(amount) AS volume, count(*) AS trade_count
FROM (SELECT DISTINCT trade_id, symbol, timestamp AS executed, price, amount FROM trades)
WHERE isfinite(price) AND price > 0 AND isfinite(amount) AND amount > 0
GROUP BY ALL
