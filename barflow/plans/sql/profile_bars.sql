-- The completeness of each value column in each series.
SELECT symbol, column_name, 'double' AS data_type, count(*) AS row_count,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       count(*) FILTER (WHERE NOT isnan(value)) AS present, count(*) FILTER (WHERE isinf(value)) AS infinite
FROM (
    SELECT symbol, timestamp, unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
           unnest([open, high, low, close, volume]) AS value
    FROM bars
)
GROUP BY ALL
