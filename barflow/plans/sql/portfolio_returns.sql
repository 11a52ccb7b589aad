-- Each forecaster's daily result with equal capital in every market that it covers at the time.
WITH daily AS (
    SELECT model, symbol, CAST(timestamp AS DATE) AS day, exp(sum(net_return)) AS growth
    FROM {signal_returns}
    GROUP BY ALL
),
shared AS (
    SELECT model, day, count(*) AS active_markets, avg(coalesce(growth, 1)) AS growth
    FROM (SELECT DISTINCT model, day FROM daily)
    JOIN (SELECT model, symbol, min(day) AS first_day, max(day) AS last_day FROM daily GROUP BY ALL) USING (model)
    LEFT JOIN daily USING (model, symbol, day)
    WHERE day BETWEEN first_day AND last_day
    GROUP BY model, day
)
SELECT *, 1 - exp(log_equity - greatest(max(log_equity) OVER (PARTITION BY model ORDER BY day), 0)) AS drawdown
FROM (
    SELECT model, day, active_markets, growth - 1 AS daily_return,
           sum(ln(growth)) OVER (PARTITION BY model ORDER BY day) AS log_equity
    FROM shared
)
