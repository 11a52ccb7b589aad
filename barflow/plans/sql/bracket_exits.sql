-- Completed trades, ended by the first bar that is two average ranges below the entry or three above it.
WITH brackets AS (
    SELECT trip.*, entry.close AS entry_close,
           entry.close - 2 * nullif(atr_14, 0) AS stop_price, entry.close + 3 * nullif(atr_14, 0) AS profit_price,
           CASE WHEN taker_fee BETWEEN 0 AND 0.1 THEN taker_fee ELSE 1e-3 END + 1e-4 AS cost
    FROM {round_trips} trip
    JOIN bars entry ON entry.symbol = trip.symbol AND entry.timestamp = entry_time
    LEFT JOIN {average_true_range} ranges ON ranges.symbol = trip.symbol AND ranges.timestamp = entry_time
    LEFT JOIN markets ON markets.symbol = trip.symbol
),
touches AS (
    SELECT model, brackets.symbol, entry_time, timestamp AS touched,
           CASE WHEN low > 0 AND low <= stop_price THEN 'stop'
                WHEN high >= profit_price THEN 'take_profit' END AS reason,
           CASE WHEN reason = 'stop' THEN least(CASE WHEN open > 0 THEN open END, stop_price)
                ELSE greatest(open, profit_price) END AS price
    FROM brackets
    JOIN {finite_bars} bar ON bar.symbol = brackets.symbol AND timestamp > entry_time AND timestamp <= exit_time
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model, brackets.symbol, entry_time ORDER BY timestamp) = 1
)
SELECT model, symbol, entry_time, coalesce(touched, exit_time) AS exit_time, coalesce(reason, 'signal') AS exit_reason,
       coalesce(price / entry_close * pow(1 - cost, 2) - 1, brackets.net_return) AS net_return,
       brackets.net_return AS net_return_without
FROM brackets LEFT JOIN touches USING (model, symbol, entry_time)
