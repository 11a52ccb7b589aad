-- True ranges, and their average taken step by step from the fourteenth on.
WITH RECURSIVE ranges AS MATERIALIZED (
    SELECT symbol, timestamp, row_number() OVER series AS step,
           greatest(high - low, abs(high - lag(close) OVER series), abs(low - lag(close) OVER series)) AS true_range
    FROM {finite_bars}
    WHERE low > 0 AND close > 0 AND low <= high
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp)
),
averages AS (
    SELECT symbol, max(step) AS step, avg(true_range) AS atr_14
    FROM ranges WHERE step <= 14 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT ranges.symbol, ranges.step, (13 * atr_14 + true_range) / 14
    FROM averages JOIN ranges ON ranges.symbol = averages.symbol AND ranges.step = averages.step + 1
)
SELECT symbol, timestamp, true_range, atr_14 FROM ranges LEFT JOIN averages USING (symbol, step)
