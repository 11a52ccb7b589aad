-- One-minute bars of the trades that arrived within ten minutes.
WITH punctual AS (SELECT * FROM trades WHERE received_at <= timestamp + INTERVAL 10 MINUTE)
SELECT * FROM (WITH trades AS (SELECT * FROM punctual) SELECT * FROM {build_bars})
