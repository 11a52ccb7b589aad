"""Schemas of the input tables. All timestamps are timezone-naive and represent UTC."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
OHLCV_FIELDS = ", ".join(f"{name} double" for name in OHLCV)

BARS_SCHEMA = f"symbol string, timestamp timestamp_ntz, {OHLCV_FIELDS}"

FEED_BARS_SCHEMA = f"exchange string, symbol string, timeframe string, timestamp timestamp_ntz, {OHLCV_FIELDS}"

CANDLE_PAGES_SCHEMA = (
    "page_seq bigint, fetched_at timestamp_ntz, exchange string, symbol string, timeframe string, "
    "payload string, fetch_error string"
)

RAW_CANDLES_SCHEMA = f"arrival_seq bigint, symbol string, timestamp bigint, {OHLCV_FIELDS}, received_at timestamp_ntz"

TRADES_SCHEMA = (
    "trade_id bigint, symbol string, timestamp timestamp_ntz, price double, amount double, side string, "
    "received_at timestamp_ntz"
)

FORECASTS_SCHEMA = "forecast_id bigint, model string, symbol string, timestamp timestamp_ntz, probability double"

MARKETS_SCHEMA = "symbol string, exchange string, base_asset string, quote_asset string, asset_class string, taker_fee double"

ENSEMBLE_FIELDS = (
    "base_margin double, "
    "inputs array<struct<feature: string, mean: double, scale: double>>, "
    "nodes array<struct<tree: int, node: int, feature: string, threshold: double, gain: double, leaf: double>>"
)

SAVED_MODELS_SCHEMA = f"model string, {ENSEMBLE_FIELDS}"

TABLE_SCHEMAS = {
    "bars": BARS_SCHEMA,
    "candle_pages": CANDLE_PAGES_SCHEMA,
    "raw_candles": RAW_CANDLES_SCHEMA,
    "trades": TRADES_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
}


def extend_schema(
    schema: StructType, field_names: Sequence[str], extra_ddl: str
) -> StructType:
    """Select ``field_names`` from ``schema``, append the fields in ``extra_ddl``, and make all fields nullable."""
    return StructType(
        [*(schema[name] for name in field_names), *StructType.fromDDL(extra_ddl)]
    ).toNullable()
