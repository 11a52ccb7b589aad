"""Small input tables for the tests. All symbols, prices and exchange responses are synthetic."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.functions.times import EPOCH, MILLISECOND
from barflow.operators.features import DEFAULT_FEATURE_SPEC
from barflow.schemas import BARS_SCHEMA, OHLCV, TABLE_SCHEMAS

INPUTS = [*OHLCV, *DEFAULT_FEATURE_SPEC.names]
START = datetime(2022, 1, 1)
NAN, INF = math.nan, math.inf

# Symbols that are edge cases for file names or comparisons, mapped to their series lengths.
EDGE_CASE_SYMBOLS = {
    "HOT/USD": 1900,
    "hot/USD": 260,
    ".IDX/A:B": 150,
    "霧 %2F+/=": 90,
    "007": 25,
    "NULL": 24,
    "": 1,
}


def minute(number: float) -> datetime:
    return START + timedelta(minutes=float(number))


def epoch_ms(time: datetime) -> int:
    return (time - EPOCH) // MILLISECOND


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema: str):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bars(spark, volumes=None, closes=None, symbol="AAA/BBB", step=1):
    """Build one series of bars with the given volumes or closes, ``step`` minutes apart."""
    length = len(volumes if closes is None else closes)
    pairs = zip(
        [1.0] * length if closes is None else closes,
        [1.0] * length if volumes is None else volumes,
    )
    return table(
        spark,
        [(symbol, minute(i * step), c, c, c, c, v) for i, (c, v) in enumerate(pairs)],
        BARS_SCHEMA,
    )


def collect_in_time_order(rows, name: str) -> list:
    return rows.toArrow().sort_by("timestamp")[name].to_pylist()


def write_tables(folder: Path, **tables) -> str:
    """Write the given input tables as Parquet and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def page(
    sequence: int, candles, symbol="AAA/BBB", exchange="north", timeframe="1m"
) -> tuple:
    """Build a ``candle_pages`` row. ``candles`` is the payload as a string or list, or None for a failed request."""
    payload = json.dumps(candles) if isinstance(candles, list) else candles
    return (
        sequence,
        minute(sequence),
        exchange,
        symbol,
        timeframe,
        payload,
        "timed out" if payload is None else None,
    )


def make_candle(number: int, close: float | None = 1.0) -> list:
    return [epoch_ms(minute(number)), close, close, close, close, 1.0]


def make_predictable_bars(lengths: dict[str, int], seed: int = 1) -> list[tuple]:
    """Generate bars where a large candle body predicts a rise five bars later and a small one predicts a fall."""
    rng = np.random.default_rng(seed)
    rows = []
    for symbol, length in lengths.items():
        closes = 100 + np.cumsum(rng.normal(0, 0.1, length + 5))
        for i, close in enumerate(closes[:length]):
            body = (0.06 if closes[i + 5] > close else 0.02) + rng.uniform(0, 0.02)
            rows.append(
                (
                    symbol,
                    minute(i),
                    close - body,
                    close + 0.1,
                    close - 0.1,
                    close,
                    rng.lognormal(3, 1),
                )
            )
    return rows


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables, skewed towards one symbol and with every data quality issue the jobs must handle."""
    rng = np.random.default_rng(seed)
    bars = [
        bar
        for symbol, length in EDGE_CASE_SYMBOLS.items()
        for bar in _make_edge_case_series(rng, symbol, length)
    ]
    tables = {
        "bars": bars,
        "raw_candles": _make_edge_case_deliveries(rng, bars),
        "candle_pages": _make_edge_case_pages(rng),
        "trades": _make_edge_case_trades(rng),
        "forecasts": _make_edge_case_forecasts(rng, bars),
        "markets": [
            ("HOT/USD", "north", "HOT", "USD", "crypto", 0.0005),
            ("hot/USD", "south", "hot", "USD", "forex", NAN),
            (".IDX/A:B", "north", "IDX", "A", None, 0.0),
        ],
        "saved_models": [
            _make_random_model(rng, "deep", 14, 6),
            _make_random_model(rng, "flat", 2, 0),
        ],
    }
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def _random_choice(rng, choices):
    return choices[rng.integers(len(choices))]


def _inject_invalid_values(rng, values, rate: float = 0.004) -> list:
    return [
        (
            _random_choice(rng, [None, NAN, INF, -INF, 0.0, -1.0])
            if rng.random() < rate
            else value
        )
        for value in values
    ]


def _make_edge_case_series(
    rng, symbol: str, length: int, start_time: datetime = minute(-100)
) -> list[tuple]:
    # Use the same gaps in every series so that symbols overlap in time. Gaps range from a minute to weeks.
    step_probs = {1: 0.9, 2: 0.04, 6: 0.01, 7: 0.01, 900: 0.037, 30_000: 0.003}
    steps = np.random.default_rng(0).choice(
        list(step_probs), length, p=list(step_probs.values())
    )
    closes = np.round(50 * np.exp(np.cumsum(rng.normal(0, 0.002, length))), 2)
    rows = []
    for i, (offset, close) in enumerate(zip(np.cumsum(steps), closes)):
        open_price = round(close + rng.normal(0, 0.05), 2)
        high = max(open_price, close) + rng.uniform(0, 0.1)
        low = min(open_price, close) - rng.uniform(0, 0.1)
        values = _inject_invalid_values(
            rng,
            [
                open_price,
                high,
                low,
                close * (3 if i % 211 == 70 else 1),
                rng.lognormal(3, 1),
            ],
        )
        if 300 <= i < 900 and i % 250:
            values[4] = None
        elif 1000 <= i < 1030:
            values = [50.0, 50.0, 50.0, 50.0, 0.0]
        elif 1100 <= i < 1130 or (length == 90 and i < 80):
            values[4] = 0.3
        rows.append((symbol, start_time + timedelta(minutes=int(offset)), *values))
    return rows


def _make_edge_case_deliveries(rng, bars) -> list[tuple]:
    last_timestamps = {symbol: time for symbol, time, *_ in bars} | {"NEW/USD": START}
    candles = []
    for symbol in ("HOT/USD", "NULL", "", "NEW/USD"):
        for new_candle in _make_edge_case_series(
            rng, symbol, 130, last_timestamps[symbol]
        ):
            candles.insert(len(candles) - (9 if rng.random() < 0.05 else 0), new_candle)
            if rng.random() < 0.4:
                duplicate = _random_choice(rng, [new_candle, _random_choice(rng, bars)])
                candles.append(
                    (
                        *duplicate[:2],
                        *_inject_invalid_values(rng, duplicate[2:], rate=0.15),
                    )
                )
    candles += [
        ("hot/USD", minute(i), 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(-120, -60)
    ]
    return [
        (7 * i, symbol, None if i % 97 == 5 else epoch_ms(time), *values, minute(5 * i))
        for i, (symbol, time, *values) in enumerate(candles)
    ]


def _make_edge_case_pages(rng) -> list[tuple]:
    # These payloads are intentionally missing, empty or malformed.
    bad_payloads = [
        None,
        "",
        "[]",
        " [ ] ",
        "<html>busy</html>",
        '{"code":1}',
        "[[1640995200000,1,2",
        "[null]",
        "[[]]",
    ]
    pages = []
    for sequence in range(120):
        start = (sequence - (15 if rng.random() < 0.2 else 0)) * 3
        candles = [
            make_candle(400 * (start + int(i)), rng.uniform(1, 9))
            for i in rng.integers(0, 14, 8)
        ]
        candles[0] = _random_choice(
            rng,
            [
                candles[0][:5],
                [*candles[0], 1],
                [None, *candles[0][1:]],
                make_candle(start, None),
            ],
        )
        payload = (
            bad_payloads[sequence // 9 % len(bad_payloads)]
            if sequence % 9 == 4
            else candles
        )
        series_key = _random_choice(
            rng,
            [
                ("HOT/USD", "north"),
                ("HOT/USD", "south"),
                *((symbol, "1") for symbol in EDGE_CASE_SYMBOLS),
            ],
        )
        pages.append(
            page(
                sequence * 1000,
                payload,
                *series_key,
                timeframe=_random_choice(rng, ["1m", "1m", "5m"]),
            )
        )
    return pages


def _make_edge_case_trades(rng) -> list[tuple]:
    trades = []
    # This range spans the start of daylight saving time in the test session's time zone.
    start_time = datetime(2022, 3, 12, 23)
    for trade_id in rng.permutation(1500).tolist():
        time = start_time + timedelta(seconds=20 * int(rng.integers(900)))
        delay = _random_choice(rng, [0, 1, 5, 30, 30, 599, 600, 601, 40_000, -90_000])
        price, amount = _inject_invalid_values(
            rng, [rng.uniform(9, 11), rng.lognormal(0, 1.5)], rate=0.03
        )
        symbol = _random_choice(rng, ["HOT/USD", "HOT/USD", "hot/USD"])
        trades.append(
            (
                trade_id,
                symbol,
                time,
                price,
                amount,
                _random_choice(rng, ["buy", None]),
                time + timedelta(0, delay),
            )
        )
    return trades + trades[:40] + trades[40:41] * 800


def _make_edge_case_forecasts(rng, bars) -> list[tuple]:
    keys = [bar[:2] for bar in bars] + [("HOT/USD", minute(-500)), ("GONE/USD", START)]
    forecasts = []
    for forecast_id in range(2500):
        model = _random_choice(rng, ["bold", "bold", "shy"])
        raw_probability = (
            rng.random()
            if rng.random() < 0.9
            else _random_choice(rng, [None, NAN, -0.1, 1.2, 0.0, 0.5, 1.0])
        )
        probability = (
            raw_probability / 3
            if model == "shy" and raw_probability
            else raw_probability
        )
        forecasts.append((forecast_id, model, *_random_choice(rng, keys), probability))
    return forecasts + forecasts[:60]


def _make_random_model(rng, name: str, num_trees: int, max_depth: int) -> tuple:
    def build_subtree(tree: int, node: int, remaining_depth: int) -> list[dict]:
        if remaining_depth == 0 or (node and rng.random() < 0.15):
            return [{"tree": tree, "node": node, "leaf": rng.normal(0, 0.2)}]
        split = {
            "feature": _random_choice(rng, INPUTS[2:]),
            "threshold": rng.normal(),
            "gain": rng.uniform(1, 9),
        }
        descendants = [
            descendant
            for side in (1, 2)
            for descendant in build_subtree(tree, 2 * node + side, remaining_depth - 1)
        ]
        return [*descendants, {"tree": tree, "node": node, **split}]

    inputs = [
        {"feature": feature, "mean": rng.uniform(0, 9), "scale": 20.0}
        for feature in reversed(INPUTS)
    ]
    return (
        name,
        0.1,
        inputs,
        [
            node
            for tree in range(num_trees, 0, -1)
            for node in build_subtree(tree, 0, max_depth)
        ],
    )
