-- Both exponential averages, taken step by step over the present volumes and repeated on the bars between.
WITH RECURSIVE present AS MATERIALIZED (
    SELECT symbol, timestamp, volume, row_number() OVER series AS step,
           pow(1 - 2 / 11, place - lag(place) OVER series) AS fast_rest,
           pow(1 - 2 / 1441, place - lag(place) OVER series) AS slow_rest
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS place FROM bars)
    WHERE isfinite(volume)
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
),
averages AS (
    SELECT symbol, timestamp, step, volume AS fast, volume AS slow FROM present WHERE step = 1
    UNION ALL
    SELECT present.symbol, present.timestamp, present.step,
           (fast_rest * fast + 2 / 11 * volume) / (fast_rest + 2 / 11),
           (slow_rest * slow + 2 / 1441 * volume) / (slow_rest + 2 / 1441)
    FROM averages JOIN present ON present.symbol = averages.symbol AND present.step = averages.step + 1
)
SELECT bars.symbol, bars.timestamp, fast AS volume_ema_10, slow AS volume_ema_1440
FROM bars ASOF LEFT JOIN averages ON bars.symbol = averages.symbol AND bars.timestamp >= averages.timestamp
