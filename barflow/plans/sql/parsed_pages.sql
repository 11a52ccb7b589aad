-- Pages with their candles; null unless the payload is a JSON array of arrays of numbers and nulls.
SELECT *, CAST(CAST(readable AS JSON) AS DOUBLE[][]) AS candles
FROM (
    SELECT *,
           CASE WHEN json_valid(payload) AND regexp_full_match(
               regexp_replace(regexp_replace(payload, '-?[0-9][0-9.eE+-]*|null', '0', 'g'), '\s', '', 'g'),
               '\[(\[(0(,0)*)?\](,\[(0(,0)*)?\])*)?\]'
           ) THEN payload END AS readable
    FROM candle_pages
)
