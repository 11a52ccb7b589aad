-- The return, growth, drawdown and risk ratios of each strategy.
WITH daily AS (
    SELECT model, symbol, CAST(timestamp AS DATE) AS day, sum(net_return) AS net, sum(market_return) AS market
    FROM {signal_returns}
    GROUP BY ALL
),
totals AS (
    SELECT model, symbol, count(*) AS days, sum(net) AS gain, sum(market) AS market_gain, avg(net) AS mean,
           sum(net) * 365 / (max(day) - min(day) + 1) AS yearly,
           stddev_samp(net) AS risk, sqrt(avg(pow(least(net, 0), 2))) AS downside
    FROM daily
    GROUP BY model, symbol
)
SELECT model, symbol, days, exp(gain) - 1 AS total_return, exp(market_gain) - 1 AS buy_hold_return,
       CASE WHEN yearly <= 700 THEN exp(yearly) - 1 END AS cagr, max_drawdown,
       CASE WHEN days > 1 AND risk >= 1e-12 THEN sqrt(365) * mean / risk END AS sharpe,
       CASE WHEN days > 1 AND downside >= 1e-12 THEN sqrt(365) * mean / downside END AS sortino
FROM totals
JOIN (SELECT model, symbol, max(drawdown) AS max_drawdown FROM {equity_curve} GROUP BY ALL) USING (model, symbol)
