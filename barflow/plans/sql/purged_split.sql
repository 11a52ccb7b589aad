-- The pooled splits without the rows whose labels were decided in a later split.
WITH staged AS (
    SELECT *, list_position(['train', 'val', 'test'], split) AS stage
    FROM {pooled_features} JOIN {label_times} USING (symbol, timestamp)
)
SELECT split, count(*) FILTER (WHERE kept) AS kept_rows, count(*) FILTER (WHERE NOT kept) AS purged_rows,
       min(timestamp) FILTER (WHERE kept) AS first_time, max(timestamp) FILTER (WHERE kept) AS last_time,
       avg(target) FILTER (WHERE kept) AS up_share
FROM (
    SELECT *, coalesce(label_time < (SELECT min(timestamp) FROM staged WHERE stage > own.stage), true) AS kept
    FROM staged own
)
GROUP BY split
