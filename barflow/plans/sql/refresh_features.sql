-- The feature rows that exist only once the new bars are added.
WITH extended AS (SELECT * FROM bars UNION ALL SELECT * FROM {incremental_bars})
SELECT *
FROM (WITH bars AS (SELECT * FROM extended) SELECT * FROM {build_features})
ANTI JOIN {build_features} USING (symbol, timestamp)
