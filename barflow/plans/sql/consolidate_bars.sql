-- One bar per symbol and minute, from the most trusted source that has it.
SELECT * FROM (
    SELECT *, 'stored' AS source FROM bars
    UNION ALL
    SELECT * EXCLUDE (arrival_seq, deliveries), 'feed' FROM {stream_latest_candles}
    UNION ALL
    SELECT * EXCLUDE (trade_count), 'trades' FROM {build_bars}
)
QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp ORDER BY list_position(['stored', 'feed', 'trades'], source)
) = 1
