-- Completed trades under four stop-loss distances.
SELECT model, stop, count(*) AS trips, count(*) FILTER (WHERE hit) AS stopped,
       count(*) FILTER (WHERE hit AND net_return > 0) AS winners_stopped,
       avg(CASE WHEN hit THEN (1 - stop) * pow(1 - fee - 1e-4, 2) - 1 ELSE net_return END) AS mean_return,
       avg(net_return) AS mean_return_without
FROM (
    SELECT *, round(worst_dip, 12) < -stop AS hit,
           CASE WHEN taker_fee BETWEEN 0 AND 0.1 THEN taker_fee ELSE 1e-3 END AS fee
    FROM (SELECT *, unnest([1e-3, 2.5e-3, 5e-3, 1e-2]) AS stop FROM {round_trips}) LEFT JOIN markets USING (symbol)
)
GROUP BY model, stop
