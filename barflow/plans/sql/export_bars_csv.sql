-- What is left of the bars after a trip through CSV.
SELECT * FROM {finite_bars}
