-- Inputs scaled to the range of the training rows of their symbol.
WITH inputs AS {split_inputs},
ranges AS (SELECT symbol, feature, min(value) AS lo, max(value) AS hi FROM inputs WHERE split = 'train' GROUP BY ALL),
scaled AS (
    SELECT * REPLACE ((value - lo) / CASE WHEN hi - lo <= 1e-9 * abs(hi) THEN 1 ELSE hi - lo END AS value)
    FROM inputs JOIN ranges USING (symbol, feature)
)
SELECT * FROM {inputs_as_columns}
