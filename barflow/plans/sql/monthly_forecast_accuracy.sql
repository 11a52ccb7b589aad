-- Accuracy by month, and its edge over guessing the commoner direction.
SELECT model, symbol, CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS forecasts,
       count(*) FILTER (WHERE prediction = target) AS hits, count(*) FILTER (WHERE target = 1) AS rises,
       hits / count(*) AS accuracy, (hits - greatest(rises, count(*) - rises)) / count(*) AS edge
FROM {settled_forecasts}
GROUP BY model, symbol, month
