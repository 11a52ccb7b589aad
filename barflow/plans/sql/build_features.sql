-- The bars whose values, features and future close are all finite.
SELECT *, CAST(future_close > close AS BIGINT) AS target
FROM (
    SELECT symbol, timestamp, open, high, low, close, volume, volume_sma_10, volume_ema_10,
           volume / nullif(lag(volume) OVER series, 0) - 1 AS volume_change,
           relative_volume_10, volume_ma_spike, volume_std_spike, volume_spike,
           price_change, price_change * volume AS price_change_vol,
           abs(close - open) AS body_abs, abs(close - open) * volume AS body_abs_vol,
           lag(volume) OVER series AS volume_lag_1,
           lag(price_change) OVER series AS price_change_lag_1,
           lag(relative_volume_10) OVER series AS relative_volume_10_lag_1,
           future_close
    FROM {trailing_stats} JOIN {volume_ema} USING (symbol, timestamp)
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
)
WHERE isfinite(CAST(COLUMNS(* EXCLUDE (symbol, timestamp)) AS DOUBLE))
