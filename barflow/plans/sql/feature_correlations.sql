-- The correlation of every pair among the inputs and the label.
WITH cells AS (
    UNPIVOT (SELECT symbol, timestamp, CAST(COLUMNS(* EXCLUDE (symbol, timestamp)) AS DOUBLE) FROM {build_features})
    ON COLUMNS(* EXCLUDE (symbol, timestamp, future_close))
    INTO NAME feature VALUE value
)
SELECT symbol, a.feature AS feature_a, b.feature AS feature_b, count(*) AS row_count,
       CASE WHEN stddev_pop(a.value) > 1e-9 * abs(avg(a.value)) AND stddev_pop(b.value) > 1e-9 * abs(avg(b.value))
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (symbol, timestamp)
WHERE a.feature < b.feature
GROUP BY symbol, a.feature, b.feature
