-- Each model's inputs ranked by their average split gain.
WITH gains AS (
    SELECT model, feature, count(gain) AS splits, coalesce(avg(gain), 0) AS mean_gain
    FROM (SELECT model, unnest(inputs, recursive := true) FROM saved_models)
    LEFT JOIN (SELECT model, unnest(nodes, recursive := true) FROM saved_models) USING (model, feature)
    GROUP BY model, feature
)
SELECT model, feature, splits,
       coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model), 0), 0) AS importance,
       CAST(row_number() OVER (PARTITION BY model ORDER BY mean_gain DESC, feature) AS INTEGER) AS rank
FROM gains
QUALIFY rank <= 20
