-- When the label of each bar became known.
SELECT symbol, timestamp, lead(timestamp, 5) OVER (PARTITION BY symbol ORDER BY timestamp) AS label_time FROM bars
