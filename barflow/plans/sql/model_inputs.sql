-- The feature table without its look-ahead column.
SELECT * EXCLUDE (future_close) FROM {build_features}
