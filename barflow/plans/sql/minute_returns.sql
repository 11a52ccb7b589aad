-- The log return of each bar that has a bar one minute before it.
SELECT later.symbol, later.timestamp, ln(later.close / earlier.close) AS log_return
FROM {finite_bars} later JOIN {finite_bars} earlier
  ON earlier.symbol = later.symbol AND earlier.timestamp + INTERVAL 1 MINUTE = later.timestamp
WHERE later.close > 0 AND earlier.close > 0
