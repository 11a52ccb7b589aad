-- The area under each forecaster's ROC curve, from the mid-ranks of its rises.
SELECT model, count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives,
       (sum(place * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT model, target,
           rank() OVER (PARTITION BY model ORDER BY probability)
               + (count(*) OVER (PARTITION BY model, probability) - 1) / 2 AS place
    FROM {settled_forecasts}
)
GROUP BY model
