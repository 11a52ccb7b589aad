-- The position at each signal and its return after costs.
SELECT model, symbol, timestamp, position, held, market_return,
       held * market_return + abs(position - held) * ln(1 - (fee + 1e-4)) AS net_return
FROM (
    SELECT *, CAST(probability > 0.5 AS INTEGER) AS position,
           CAST(coalesce(last_probability > 0.5, false) AS INTEGER) AS held,
           CASE WHEN taker_fee BETWEEN 0 AND 0.1 THEN taker_fee ELSE 1e-3 END AS fee
    FROM {tradable_signals} LEFT JOIN markets USING (symbol)
)
