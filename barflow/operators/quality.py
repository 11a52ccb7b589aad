"""Data quality checks and repairs for stored bars and the live feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barflow.functions.scalar import finite_or_null, is_finite, quote_identifier
from barflow.functions.times import MICROSECOND, MINUTE, day_of, elapsed, interval
from barflow.functions.windows import lead
from barflow.operators.blocks import Blocks
from barflow.operators.deliveries import ARRIVAL, dedup_bars
from barflow.operators.lookups import join_summary
from barflow.operators.ranks import exact_quantiles
from barflow.operators.slices import PAGE_BARS
from barflow.schemas import OHLCV, PRICES
from barflow.series import BY_SYMBOL, Series

# A HyperLogLog sketch with 2**15 registers estimates distinct counts with a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def profile_table(df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Profile each value column per series: data type, row count, time range, and non-missing and infinite counts."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in series.row_key}

    def count_values(name: str) -> Column:
        quoted = quote_identifier(name)
        present_sql = f"count({quoted})"
        infinite_sql = "0L"
        if dtypes[name] in ("double", "float"):
            present_sql = f"count(nanvl({quoted}, NULL))"
            infinite_sql = f"count_if(abs({quoted}) = double('inf'))"
        return F.expr(
            f"named_struct('present', {present_sql}, 'infinite', {infinite_sql})"
        )

    aggs = {
        "row_count": count("*"),
        "first_time": F.min(series.time),
        "last_time": F.max(series.time),
    }
    return (
        df.groupBy(*series.keys)
        .agg(
            *(expr.alias(name) for name, expr in aggs.items()),
            array(*map(count_values, dtypes)).alias("_columns"),
        )
        .select(*series.keys, *aggs, posexplode("_columns"))
        .select(
            *series.keys,
            get(lit(list(dtypes)), "pos").alias("column_name"),
            get(lit(list(dtypes.values())), "pos").alias("data_type"),
            *aggs,
            "col.*",
        )
    )


def rejection_reason() -> Column:
    """Return the first validation rule a bar fails, or null if the bar is valid."""
    out_of_range = (col("high") < greatest("open", "close", "low")) | (
        col("low") > least("open", "close")
    )
    return (
        when(~is_finite(*OHLCV).eqNullSafe(True), "missing_value")
        .when(least(*PRICES) <= 0, "bad_price")
        .when(col("volume") < 0, "bad_volume")
        .when(out_of_range, "bad_range")
    )


def validate_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bars into valid and rejected rows. Rejected rows get a ``reason``, with NaN and infinities set to null."""
    checked_df = bars.withColumn("reason", rejection_reason())
    rejected_df = checked_df.where(col("reason").isNotNull()).withColumns(
        {c: finite_or_null(c) for c in OHLCV}
    )
    return checked_df.where(col("reason").isNull()).drop("reason"), rejected_df


def bar_gaps(
    bars: DataFrame,
    step: timedelta = MINUTE,
    page_size: int = PAGE_BARS,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Find gaps within each series and the number of download requests needed to backfill each gap."""
    blocks = Blocks.cut(bars.select(*series.row_key), series, ahead=1)
    missing_count = elapsed(series.time, "_next", step) - 1
    return (
        blocks.with_columns({"_next": lead(series.time, blocks.window, 1)})
        .merge()
        .where(missing_count > 0)
        .select(
            *series.keys,
            (col(series.time) + interval(step)).alias("gap_start"),
            (col("_next") - interval(step)).alias("gap_end"),
            missing_count.alias("missing_bars"),
            ceil(missing_count / page_size).alias("requests"),
        )
    )


def fill_short_gaps(
    bars: DataFrame,
    max_gap_bars: int = 5,
    step: timedelta = MINUTE,
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap_bars`` with zero-volume bars at the last known close, flagged ``filled``."""
    blocks = Blocks.cut(
        bars.select(*series.row_key, *OHLCV, finite_or_null("close").alias("_close")),
        series,
        ahead=1,
    )
    missing_count = elapsed(series.time, lead(series.time, blocks.window, 1), step) - 1
    fill_count = when(
        col("_missing").between(1, max_gap_bars), col("_missing")
    ).otherwise(0)
    time_col = col(series.time)
    is_filled = col("_step") > 0
    return (
        blocks.with_columns({"_missing": missing_count})
        .forward_fill({"_last_close": "_close"})
        .merge()
        .withColumn("_step", explode(sequence(lit(0), fill_count)))
        .select(
            *series.keys,
            when(is_filled, time_col + interval(step) * col("_step"))
            .otherwise(time_col)
            .alias(series.time),
            *(
                when(is_filled, col("_last_close")).otherwise(col(name)).alias(name)
                for name in PRICES
            ),
            when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )


def price_outliers(
    returns: DataFrame, threshold: float = 10.0, series: Series = BY_SYMBOL
) -> DataFrame:
    """Find returns more than ``threshold`` median absolute deviations (MADs) from their series' median.

    ``score`` is the signed deviation in MADs. ``returns`` should be a materialized ``minute_returns`` table because
    it is read several times.
    """
    keys = series.keys
    centred_df = join_summary(
        returns, exact_quantiles(returns, keys, "log_return", {"median": 0.5}), keys
    )
    centred_df = centred_df.withColumn("offset", col("log_return") - col("median"))
    mad_df = exact_quantiles(
        centred_df.withColumn("distance", F.abs("offset")),
        keys,
        "distance",
        {"spread": 0.5},
    )
    return (
        join_summary(centred_df, mad_df, keys)
        .select(
            *series.row_key, "log_return", try_divide("offset", "spread").alias("score")
        )
        .where(F.abs("score") > threshold)
    )


def feed_discrepancies(
    stored_bars: DataFrame, deliveries: DataFrame, series: Series = BY_SYMBOL
) -> DataFrame:
    """Reconcile stored bars against their latest feed deliveries, returning one row per mismatched value."""
    latest_df = dedup_bars(deliveries, series, keep="last")
    feed_df = latest_df.select(
        *series.row_key, ARRIVAL, *(finite_or_null(c).alias(f"feed_{c}") for c in OHLCV)
    )
    value_pairs = [
        struct(
            lit(c).alias("column_name"),
            finite_or_null(c).alias("stored_value"),
            col(f"feed_{c}").alias("feed_value"),
        )
        for c in OHLCV
    ]
    return (
        stored_bars.join(feed_df, series.time_order)
        .select(*series.row_key, inline(array(*value_pairs)), ARRIVAL)
        .where(~col("stored_value").eqNullSafe(col("feed_value")))
    )


def feed_health(deliveries: DataFrame, bar_duration: timedelta = MINUTE) -> DataFrame:
    """Compute delivery counts, approximate distinct candles and delay percentiles per exchange and arrival day.

    Delay is measured in seconds from the end of the candle, so it is negative for a candle that is still open.
    """
    delay_seconds = (
        elapsed("timestamp", "received_at", MICROSECOND) - bar_duration // MICROSECOND
    ) / 1e6
    candle_sketch = hll_sketch_agg(
        xxhash64("symbol", "timestamp"), _DISTINCT_SKETCH_BITS
    )
    delay_percentiles = percentile_approx(delay_seconds, [0.5, 0.99])
    return deliveries.groupBy("exchange", day_of("received_at").alias("day")).agg(
        count("*").alias("deliveries"),
        least(hll_sketch_estimate(candle_sketch), count("*")).alias("distinct_candles"),
        delay_percentiles[0].alias("delay_p50"),
        delay_percentiles[1].alias("delay_p99"),
    )
