from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from barflow.llm.arrays import combine_hashes
from barflow.llm.batches import arrow_schema
from barflow.llm.packed import to_rows, to_table
from barflow.llm.routes import Keys, Routes, gather_responses, shard_of

NUM_BLOCKS = 30


@pytest.fixture(scope="module")
def held():
    """Return each block's hashes in ascending order. The first block is empty, and all others share a hot key."""
    rng = np.random.default_rng(3)
    samples = [
        np.append(rng.integers(1, 900, 200), 1000) for _ in range(NUM_BLOCKS - 1)
    ]
    return [
        np.zeros(0, np.uint64),
        *(np.unique(combine_hashes([sample])) for sample in samples),
    ]


def make_keys(spark, block_hashes, n_shards):
    rows = (
        {"block": block, "hashes": hashes} for block, hashes in enumerate(block_hashes)
    )
    blocks = spark.createDataFrame(
        to_table(rows, arrow_schema("block long, hashes binary"))
    )
    return Keys(
        blocks,
        lambda row: {
            "shards": shard_of(row["hashes"], n_shards),
            "keys": row["hashes"],
        },
        "keys binary",
    )


def answers_by_block(responses, name):
    rows_by_block = defaultdict(list)
    for row in to_rows(responses.toArrow()):
        rows_by_block[row["block"]].append(row)
    return [
        gather_responses(rows_by_block[block], name).tolist()
        for block in range(NUM_BLOCKS)
    ]


@pytest.mark.parametrize("fan_out", [30, 4])
def test_returns_global_key_counts_with_and_without_relays(spark, held, fan_out):
    def count_keys(request):
        _, inverse, counts = np.unique(
            request["keys"], return_inverse=True, return_counts=True
        )
        return {"holders": counts[inverse]}

    responses = Routes(NUM_BLOCKS, NUM_BLOCKS, fan_out).ask(
        make_keys(spark, held, NUM_BLOCKS), count_keys, "holders binary"
    )
    expected_counts = Counter(np.concatenate(held).tolist())
    assert answers_by_block(responses, "holders") == [
        [expected_counts[key] for key in hashes.tolist()] for hashes in held
    ]


def test_routing_respects_fan_out_and_preserves_all_keys(spark, held):
    hops = Routes(NUM_BLOCKS, NUM_BLOCKS, 4).parcels(make_keys(spark, held, NUM_BLOCKS))
    assert len(hops) == 3
    for hop in hops:
        messages = hop.select("sender", "n_keys").collect()
        assert max(Counter(message.sender for message in messages).values()) <= 4
        assert sum(message.n_keys for message in messages) == sum(map(len, held))


def test_small_table_lookup_splits_large_corpus_into_bounded_groups(
    spark, held, any_size
):
    def lookup_values(request, shard_rows):
        n_keys = len(request["keys"])
        return {
            "value": np.full(n_keys, shard_rows[0]["value"]),
            "seen": np.full(n_keys, n_keys),
        }

    lookup_table = spark.range(2).select(
        col("id").alias("shard"), (col("id") + 70).alias("value")
    )
    responses = Routes(NUM_BLOCKS, 2, 4).ask(
        make_keys(spark, held, 2),
        lookup_values,
        "value binary, seen binary",
        lookup_table,
    )
    assert answers_by_block(responses, "value") == [
        (shard_of(hashes, 2) + 70).tolist() for hashes in held
    ]
    assert max(
        max(group_sizes, default=0)
        for group_sizes in answers_by_block(responses, "seen")
    ) <= 4 * max(map(len, held))
