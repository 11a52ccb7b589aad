-- The confusion counts and scores of each forecaster.
SELECT model,
       count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       avg(-ln(greatest(CASE WHEN target = 1 THEN probability ELSE 1 - probability END, 1e-15))) AS log_loss
FROM {settled_forecasts}
GROUP BY model
