-- Returns more than ten median absolute deviations from the median.
SELECT symbol, timestamp, log_return, gap / nullif(median(abs(gap)) OVER (PARTITION BY symbol), 0) AS score
FROM (SELECT *, log_return - median(log_return) OVER (PARTITION BY symbol) AS gap FROM {minute_returns})
QUALIFY abs(score) > 10
