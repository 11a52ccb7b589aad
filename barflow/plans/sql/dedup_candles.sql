-- The first delivery of each candle, and whether any other differs from it.
SELECT kept.symbol, kept.timestamp, kept.arrival_seq, kept.open, kept.high, kept.low, kept.close, kept.volume,
       count(*) AS deliveries,
       bool_or(
           other.open IS DISTINCT FROM kept.open OR other.high IS DISTINCT FROM kept.high
           OR other.low IS DISTINCT FROM kept.low OR other.close IS DISTINCT FROM kept.close
           OR other.volume IS DISTINCT FROM kept.volume
       ) AS revised
FROM {first_deliveries} kept JOIN {timed_deliveries} other USING (symbol, timestamp)
GROUP BY ALL
