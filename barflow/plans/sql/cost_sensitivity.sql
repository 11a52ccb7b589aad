-- The result of each strategy at three thresholds and three costs.
SELECT model, symbol, threshold, cost, orders, gross + orders * ln(1 - cost) AS log_return
FROM (
    SELECT model, symbol, threshold, unnest([0e0, 5e-4, 1e-3]) AS cost,
           count(*) FILTER (WHERE (probability > threshold) <> coalesce(last_probability > threshold, false)) AS orders,
           sum(CASE WHEN last_probability > threshold THEN market_return ELSE 0 END) AS gross
    FROM (SELECT *, unnest([0.5e0, 0.55e0, 0.6e0]) AS threshold FROM {tradable_signals})
    GROUP BY model, symbol, threshold
)
