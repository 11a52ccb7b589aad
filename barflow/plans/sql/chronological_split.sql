-- The split of each feature row.
SELECT symbol, timestamp, pos, split FROM {split_features}
