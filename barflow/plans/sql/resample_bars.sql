-- Complete bars rolled up to three timeframes.
SELECT symbol, timeframe, time_bucket(length, bar_time) AS timestamp,
       arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_time) AS close,
       sum(volume) AS volume, count(*) AS bars
FROM (
    SELECT * EXCLUDE (timestamp), timestamp AS bar_time,
           unnest(['5m', '1h', '1d']) AS timeframe,
           unnest([INTERVAL 5 MINUTE, INTERVAL 1 HOUR, INTERVAL 1 DAY]) AS length
    FROM {finite_bars}
    WHERE open + high + low + close + volume IS NOT NULL
)
GROUP BY ALL
