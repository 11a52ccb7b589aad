-- The bars that break a rule, with the first that they break.
SELECT *,
       CASE WHEN open + high + low + close + volume IS NULL THEN 'missing_value'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
            WHEN volume < 0 THEN 'bad_volume'
            WHEN high < open OR high < close OR high < low OR low > open OR low > close THEN 'bad_range' END AS reason
FROM {finite_bars}
WHERE reason IS NOT NULL
