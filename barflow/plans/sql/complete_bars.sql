-- The bars without a missing value.
SELECT * FROM bars WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
