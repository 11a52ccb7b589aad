from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from barflow.llm import sharding
from barflow.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, collect_sorted_rows


def assign_doc_shards(docs, ring):
    return assign_shards(docs, ring, col("text"), col("doc_id"))


def make_numbered_docs(spark, rows):
    return spark.range(rows).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )


def test_shards_are_balanced_and_slots_contiguous_with_hot_key(spark, any_size):
    rows = [
        *((index, "hot" if index % 3 == 0 else str(index)) for index in range(3000)),
        *EDGE_CASE_DOCS,
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"shard": lit("x"), "node": lit("mine")}
    )
    result = assign_doc_shards(docs, Ring(40))
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(result, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert list(slots_by_shard) == list(range(40)) and {
        len(slots) for slots in slots_by_shard.values()
    } == {75, 76}
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert collect_sorted_rows(result, "doc_id", "text", "node") == sort_rows(
        (*row, "mine") for row in rows
    )
    columns = ("doc_id", "text", "shard", "slot")
    assert collect_sorted_rows(
        assign_doc_shards(docs.repartition(5), Ring(40)), *columns
    ) == collect_sorted_rows(result, *columns)


def test_many_duplicate_rows_are_ranked_in_small_cells_without_splitting_other_keys(
    spark, monkeypatch
):
    original_place, cell_sizes = sharding._place, []

    def place_spy(cells, *args):
        cell_sizes.extend(cell.rows for cell in cells)
        return original_place(cells, *args)

    monkeypatch.setattr(sharding, "_place", place_spy)
    docs = spark.createDataFrame(
        [(None, None)] * 2000 + [(index, str(index // 4)) for index in range(2000)],
        DOCS_SCHEMA,
    )
    columns = ("shard", "slot", "doc_id", "text")
    actual = collect_sorted_rows(assign_doc_shards(docs, Ring(8)), *columns)
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in range(8) for slot in range(500)
    ]
    assert len({(shard, text) for shard, _, _, text in actual if text}) == 500
    assert (
        collect_sorted_rows(assign_doc_shards(docs.repartition(3), Ring(8)), *columns)
        == actual
    )
    assert max(cell_sizes) < 200


@pytest.mark.parametrize("slack", [0.0, 0.05])
def test_clockwise_probing_skips_only_full_shards(spark, slack):
    ring = Ring(10, virtual_nodes=8, slack=slack)
    rows = collect_sorted_rows(
        assign_doc_shards(make_numbered_docs(spark, 2003), ring),
        xxhash64("text"),
        "shard",
    )
    (node_hashes, node_shards), capacities, loads = (
        ring.nodes(),
        ring.capacities(2003),
        Counter(shard for _, shard in rows),
    )
    assert all(loads[shard] <= capacity for shard, capacity in enumerate(capacities))
    hops = 0
    for key_hash, shard in rows:
        node = bisect_left(node_hashes, key_hash)
        while (probed_shard := node_shards[node % len(node_hashes)]) != shard:
            assert loads[probed_shard] == capacities[probed_shard]
            node, hops = node + 1, hops + 1
    assert hops > 0


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        set(
            collect_sorted_rows(
                assign_doc_shards(make_numbered_docs(spark, 20_000), Ring(n)),
                "doc_id",
                "shard",
            )
        )
        for n in (40, 41)
    )
    assert len(after - before) < 0.07 * 20_000


def test_equal_keys_are_colocated_and_shards_are_written_in_slot_order(spark, folder):
    docs = make_numbered_docs(spark, 2000).withColumn(
        "text", expr("if(doc_id < 300, doc_id % 100, doc_id)")
    )
    result = assign_doc_shards(docs, Ring(20))
    assert result.select("text", "shard").distinct().count() == 1800
    write_shards(result, folder / "shards", file_rows=60)
    assert spark.read.parquet(f"{folder}/shards").count() == 2000
    partition = spark.read.parquet(f"{folder}/shards/shard=3/slot_range=1")
    assert [row.slot for row in partition.collect()] == list(range(60, 100))
