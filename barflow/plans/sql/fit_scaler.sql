-- The mean and population deviation of each input over the training rows of each symbol.
SELECT symbol, feature, count(*) AS train_rows, avg(value) AS mean,
       CASE WHEN stddev_pop(value) <= 1e-9 * abs(avg(value)) THEN 1 ELSE stddev_pop(value) END AS scale
FROM {split_inputs}
WHERE split = 'train'
GROUP BY symbol, feature
