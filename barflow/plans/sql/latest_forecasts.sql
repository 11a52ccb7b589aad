-- The last valid forecast of each model for each bar.
SELECT * FROM forecasts WHERE probability BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model, symbol, timestamp ORDER BY forecast_id DESC) = 1
