-- The distribution of each forecaster's trades.
SELECT model, count(*) AS trips, avg(CAST(net_return > 0 AS INTEGER)) AS win_rate,
       sum(greatest(net_return, 0)) / -sum(net_return) FILTER (WHERE net_return < 0) AS profit_factor,
       avg(net_return) AS mean_return, quantile_cont(net_return, 0.05) AS return_p05,
       quantile_cont(net_return, 0.5) AS return_p50, quantile_cont(net_return, 0.95) AS return_p95,
       quantile_cont(holding_minutes, 0.5) AS median_holding_minutes
FROM {round_trips}
GROUP BY model
