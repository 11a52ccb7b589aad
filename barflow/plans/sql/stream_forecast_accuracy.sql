-- Accuracy by day.
SELECT model, CAST(timestamp AS DATE) AS day, count(*) AS settled,
       count(*) FILTER (WHERE prediction = target) AS hits, hits / settled AS accuracy
FROM {settled_forecasts}
GROUP BY model, day
