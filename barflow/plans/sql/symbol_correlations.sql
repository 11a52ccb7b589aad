-- The correlation of each pair of symbols with at least 30 returns in common.
WITH moves AS {minute_returns}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM moves a JOIN moves b ON a.timestamp = b.timestamp AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 30
