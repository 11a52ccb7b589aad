-- Scores per class that occurs, then accuracy and the two averages.
WITH classes AS (
    SELECT model, class, hits,
           coalesce(hits / nullif(claimed, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
           2 * hits / (claimed + support) AS f1, support
    FROM (
        SELECT model, unnest(['0', '1']) AS class, unnest([tn, tp]) AS hits,
               unnest([tn + fn, tp + fp]) AS claimed, unnest([tn + fp, tp + fn]) AS support
        FROM {forecast_metrics}
    )
    WHERE claimed + support > 0
)
SELECT * EXCLUDE (hits) FROM classes
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(support), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), CAST(sum(support) AS BIGINT)
FROM classes GROUP BY model
