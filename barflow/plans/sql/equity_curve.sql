-- Running returns, and the fall from their peak.
SELECT *, 1 - exp(log_equity - greatest(max(log_equity) OVER (PARTITION BY model, symbol ORDER BY timestamp), 0))
              AS drawdown
FROM (
    SELECT model, symbol, timestamp,
           sum(net_return) OVER strategy AS log_equity, sum(market_return) OVER strategy AS log_buy_hold
    FROM {signal_returns}
    WINDOW strategy AS (PARTITION BY model, symbol ORDER BY timestamp)
)
