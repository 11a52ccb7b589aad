-- Feature rows with their place and split within their own symbol.
SELECT * EXCLUDE (n),
       CASE WHEN pos < floor(n * 0.7e0) THEN 'train'
            WHEN pos < floor(n * 0.7e0) + floor(n * 0.15e0) THEN 'val' ELSE 'test' END AS split
FROM (
    SELECT *, row_number() OVER (series ORDER BY timestamp) - 1 AS pos, count(*) OVER series AS n
    FROM {build_features}
    WINDOW series AS (PARTITION BY symbol)
)
