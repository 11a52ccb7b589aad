-- Three values as they were one, two and five bars earlier.
SELECT symbol, timestamp,
       lag(volume, 1) OVER series AS volume_lag_1,
       lag(volume, 2) OVER series AS volume_lag_2,
       lag(volume, 5) OVER series AS volume_lag_5,
       lag(price_change, 1) OVER series AS price_change_lag_1,
       lag(price_change, 2) OVER series AS price_change_lag_2,
       lag(price_change, 5) OVER series AS price_change_lag_5,
       lag(relative_volume_10, 1) OVER series AS relative_volume_10_lag_1,
       lag(relative_volume_10, 2) OVER series AS relative_volume_10_lag_2,
       lag(relative_volume_10, 5) OVER series AS relative_volume_10_lag_5
FROM {trailing_stats}
WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
