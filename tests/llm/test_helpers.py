import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when, xxhash64

from barflow.llm.arrays import distinct_rows
from barflow.llm.batches import append_columns, clean_text_column
from barflow.llm.bloom import BloomFilter
from barflow.llm.components import connected_components
from barflow.llm.joins import lookup_join
from barflow.llm.packed import pack, unpack
from barflow.llm.scratch import Scratch
from barflow.sources.files import Location
from tests.llm.corpus import collect_sorted_rows


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.booleans(),
    st.sampled_from(["i8", "u8", "f8"]),
)
def test_pack_unpack_round_trip_is_lossless(values, ascending, dtype):
    array = np.array(sorted(values) if ascending else values, np.int64).view(dtype)
    unpacked = unpack(pack(array))
    assert unpacked.dtype == array.dtype and unpacked.tobytes() == array.tobytes()


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**40])] * 3)))
def test_distinct_rows_are_exact_beyond_64_bits(rows):
    first_indices, ranks = distinct_rows(
        list(np.array(rows, np.int64).reshape(-1, 3).T)
    )
    assert [rows[index] for index in first_indices] == sorted(set(rows))
    assert [rows[first_indices[rank]] for rank in ranks] == rows


def test_append_columns_preserves_special_names_and_overwrites_output_column(spark):
    df = spark.createDataFrame(
        [("ab", 1, 2, 3), (None, 4, 5, 6)], ["text", "a.b", "input_0", "size"]
    )
    result_df = append_columns(
        df,
        lambda texts: {"size": [len(t) for t in texts.to_pylist()]},
        "size int",
        clean_text_column(),
    )
    assert result_df.columns == df.columns
    assert sorted(result_df.collect(), key=lambda row: row[1]) == [
        ("ab", 1, 2, 2),
        (None, 4, 5, 0),
    ]


def test_lookup_join_salts_hot_key_and_matches_regular_join(spark, as_if_large):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 50).otherwise(7)
    )
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], col("id"), "left")
    assert collect_sorted_rows(joined_df, "id", "value") == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    assert (
        "pmod(xxhash64(id" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_bloom_filter_accepts_inserted_hashes_and_rejects_others(spark):
    hashes = spark.range(20_000).select(xxhash64("id").alias("hash"), "id")
    values = hashes.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    assert BloomFilter(hashes.where("id < 500"), "hash").passing(
        values
    ).tolist() == list(range(500))


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5, 5),
        (None, 6),
        (8, 7),
        (7, 8),
    ]
    with Scratch() as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        ).collect()
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([*range(500, 700), 999], 500),
        7: 7,
        8: 7,
    }
    assert sorted(actual) == sorted(expected.items())


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch() as scratch:
        file = Location(spark, scratch.store(spark.range(3)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()
