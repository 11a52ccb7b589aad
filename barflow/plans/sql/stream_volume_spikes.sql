-- The spikes among the deliveries that were later than everything stored or delivered before them.
WITH joining AS {joining_candles},
extended AS (SELECT * FROM bars UNION ALL SELECT * FROM joining)
SELECT symbol, timestamp, volume, volume_ma_spike, volume_std_spike
FROM (WITH bars AS (SELECT * FROM extended) SELECT * FROM {trailing_stats})
SEMI JOIN joining USING (symbol, timestamp)
WHERE volume_spike = 1
