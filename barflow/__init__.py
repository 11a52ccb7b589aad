"""Price and volume analytics on Spark: from raw candles to bars, features, models and backtests."""

import sys

from pyspark import cloudpickle

from barflow.series import BY_FEED, BY_STRATEGY, BY_SYMBOL, Series
from barflow.session import build_session

__all__ = ["BY_FEED", "BY_STRATEGY", "BY_SYMBOL", "Series", "build_session"]

# Pickle the few helpers that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
