"""Helpers for comparing tables regardless of row order."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                # Parquet statistics exclude NaN, so predicate pushdown could drop rows that contain it.
                conn.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return conn.sql(query).to_arrow_table()


def assert_tables_equal(
    actual, expected, rtol: float = 1e-9, atol: float = 1e-10
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=atol,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_numpy(), expected_col.to_numpy(), err_msg=field.name
            )


@contextmanager
def tuned(spark, settings):
    """Override library settings for the duration of a ``with`` block."""
    for setting, value in settings.items():
        spark.conf.set(setting.key, str(value))
    try:
        yield
    finally:
        for setting in settings:
            spark.conf.unset(setting.key)
