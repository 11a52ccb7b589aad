-- The trailing statistics of volume for every bar.
SELECT symbol, timestamp, volume_sma_10, relative_volume_10, volume_ma_spike, volume_std_spike,
       (volume - volume_ma_spike) / nullif(volume_std_spike, 0) AS volume_zscore, volume_spike
FROM {trailing_stats}
