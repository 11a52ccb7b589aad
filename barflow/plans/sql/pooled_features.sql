-- Feature rows with their place and split on the time line of all symbols.
SELECT * EXCLUDE (n),
       CASE WHEN pos < floor(n * 0.7e0) THEN 'train'
            WHEN pos < floor(n * 0.7e0) + floor(n * 0.15e0) THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY timestamp, symbol) - 1 AS pos, count(*) OVER () AS n FROM {build_features})
