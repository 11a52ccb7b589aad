-- The table `scaled`, which has a row per input, with a column per input.
SELECT * EXCLUDE (target), target
FROM (
    PIVOT scaled
    ON feature IN (
        'open', 'high', 'low', 'close', 'volume', 'volume_sma_10', 'volume_ema_10', 'volume_change',
        'relative_volume_10', 'volume_ma_spike', 'volume_std_spike', 'volume_spike', 'price_change', 'price_change_vol',
        'body_abs', 'body_abs_vol', 'volume_lag_1', 'price_change_lag_1', 'relative_volume_10_lag_1'
    )
    USING first(value)
    GROUP BY symbol, timestamp, split, target
)
