-- The runs of absent minutes between neighbouring bars.
SELECT symbol, earlier + INTERVAL 1 MINUTE AS gap_start, timestamp - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', earlier, timestamp) - 1 AS missing_bars, (missing_bars + 999) // 1000 AS requests
FROM (SELECT symbol, timestamp, lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS earlier FROM bars)
WHERE missing_bars > 0
