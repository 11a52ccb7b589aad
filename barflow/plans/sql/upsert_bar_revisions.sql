-- The stored bars, each replaced by its last complete delivery if it has one.
WITH latest AS (
    SELECT symbol, timestamp, open, high, low, close, volume
    FROM {timed_deliveries}
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY arrival_seq DESC) = 1
)
SELECT *, 'unchanged' AS action FROM bars ANTI JOIN latest USING (symbol, timestamp)
UNION ALL
SELECT latest.*,
       CASE WHEN bars.symbol IS NULL THEN 'inserted'
            WHEN latest.open = bars.open AND latest.high = bars.high AND latest.low = bars.low
                 AND latest.close = bars.close AND latest.volume = bars.volume THEN 'unchanged'
            ELSE 'updated' END
FROM latest LEFT JOIN bars ON bars.symbol = latest.symbol AND bars.timestamp = latest.timestamp
