-- Stated probabilities in ten bins, beside how often price rose.
SELECT model, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS forecasts,
       avg(probability) AS mean_probability, avg(target) AS up_share, avg(pow(probability - target, 2)) AS brier_score
FROM {settled_forecasts}
GROUP BY model, bin
