-- Finite bars with the trailing statistics of their volume, their price change and their future close.
SELECT *,
       CASE WHEN volume_sma_10 > 0 THEN volume / volume_sma_10 ELSE 0 END AS relative_volume_10,
       CAST(coalesce(volume_std_spike > 0 AND volume > volume_ma_spike + 2 * volume_std_spike, false) AS BIGINT)
           AS volume_spike
FROM (
    SELECT *,
           CASE WHEN count(volume) OVER ten = 10 THEN avg(volume) OVER ten END AS volume_sma_10,
           CASE WHEN count(volume) OVER twenty = 20 THEN avg(volume) OVER twenty END AS volume_ma_spike,
           CASE WHEN count(volume) OVER twenty < 20 THEN NULL
                WHEN min(volume) OVER twenty = max(volume) OVER twenty THEN 0
                ELSE stddev_samp(volume) OVER twenty END AS volume_std_spike,
           close - lag(close) OVER series AS price_change,
           lead(close, 5) OVER series AS future_close
    FROM {finite_bars}
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp),
           ten AS (series ROWS 9 PRECEDING),
           twenty AS (series ROWS 19 PRECEDING)
)
