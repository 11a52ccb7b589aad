-- Inputs standardised by the training rows of their symbol.
WITH scaled AS (
    SELECT * REPLACE ((value - mean) / scale AS value) FROM {split_inputs} JOIN {fit_scaler} USING (symbol, feature)
)
SELECT * FROM {inputs_as_columns}
