-- One row per feature row and model input.
UNPIVOT (
    SELECT * EXCLUDE (future_close, pos) REPLACE (CAST(volume_spike AS DOUBLE) AS volume_spike) FROM {split_features}
)
ON COLUMNS(* EXCLUDE (symbol, timestamp, split, target))
INTO NAME feature VALUE value
