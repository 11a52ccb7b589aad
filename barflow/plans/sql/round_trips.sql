-- Completed trades, with the lowest low while each was open.
WITH numbered AS (
    SELECT *, count(*) FILTER (WHERE held = 0) OVER (PARTITION BY model, symbol ORDER BY timestamp) AS trip
    FROM {signal_returns}
    WHERE position = 1 OR held = 1
),
trips AS (
    SELECT model, symbol, min(timestamp) AS entry_time, max(timestamp) AS exit_time,
           exp(sum(net_return)) - 1 AS net_return
    FROM numbered
    GROUP BY model, symbol, trip
    HAVING min(position) = 0
)
SELECT model, trips.symbol, entry_time, exit_time, date_diff('minute', entry_time, exit_time) AS holding_minutes,
       net_return, least(min(during.low) FILTER (WHERE during.low > 0) / min(entry.close) - 1, 0) AS worst_dip
FROM trips
JOIN bars entry ON entry.symbol = trips.symbol AND entry.timestamp = entry_time
JOIN {finite_bars} during
  ON during.symbol = trips.symbol AND during.timestamp > entry_time AND during.timestamp <= exit_time
GROUP BY ALL
