-- The state, coverage and yield of each page.
WITH coverage AS (
    SELECT page_seq, count(*) AS usable, min(timestamp) AS first_time, max(timestamp) AS last_time,
           count(DISTINCT timestamp) FILTER (WHERE page_seq = first_page) AS new_bars
    FROM (
        SELECT *, min(page_seq) OVER (PARTITION BY exchange, symbol, timeframe, timestamp) AS first_page
        FROM {decode_pages}
    )
    GROUP BY page_seq
)
SELECT page_seq,
       CASE WHEN payload IS NULL THEN 'failed' WHEN candles IS NULL THEN 'unreadable'
            WHEN len(candles) = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(usable, 0) AS usable_candles,
       coalesce(len(candles), 0) - coalesce(usable, 0) AS dropped_candles,
       first_time, last_time, coalesce(new_bars, 0) AS new_bars
FROM {parsed_pages} LEFT JOIN coverage USING (page_seq)
