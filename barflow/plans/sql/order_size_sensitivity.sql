-- The result of each strategy when orders of three sizes slip by the square-root law.
SELECT model, symbol, order_value, count(impact) AS orders, count(*) FILTER (WHERE impact = 5e-2) AS clipped_orders,
       avg(impact) AS mean_impact, sum(net_return + ln(1 - coalesce(impact, 0))) AS log_return
FROM (
    SELECT *,
           CASE WHEN position = held THEN NULL
                WHEN high > 0 AND low > 0 AND volume > 0
                THEN least(abs(high - low) / close * sqrt(order_value / (volume * close)), 5e-2)
                ELSE 5e-2 END AS impact
    FROM (SELECT *, unnest([1e2, 1e4, 1e6]) AS order_value FROM {signal_returns})
    JOIN {finite_bars} USING (symbol, timestamp)
)
GROUP BY model, symbol, order_value
