"""Request/response routing between word blocks and hash shards.

Each block sends a key once, so a key that occurs in every document costs only one entry per block. Keys are batched
into messages (``parcels``), rows that hold whole arrays. Block and shard counts both grow with the corpus, so an
all-to-all exchange would need a quadratic number of messages. Each sender's fan-out is therefore capped: when there are
more shards, each relay collects about one block of keys for a shard range and repartitions them into smaller ranges.

Responses follow the request path in reverse and preserve request order, so they carry no keys. The blocks must be
materialized so that this order is deterministic across task retries.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from barflow.llm.arrays import iter_runs
from barflow.llm.batches import arrow_schema
from barflow.llm.joins import lookup_join
from barflow.llm.packed import Row, concat_column, map_cogroups, map_groups, map_rows
from barflow.llm.word_blocks import size_in_blocks
from barflow.settings import Setting

# Maximum number of messages per block or relay. Routing takes one shuffle per factor of this in the shard count.
FAN_OUT = Setting("spark.barflow.llm.fanOut", 1000)


def shard_of(hashes: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    """Map each hash to its shard. Sorted hashes produce sorted shard ids."""
    scaled = (hashes >> 32).view(np.int64)
    scaled *= n_shards
    scaled >>= 32
    return scaled


def gather_responses(answers: list[Row], name: str) -> np.ndarray:
    """Concatenate one column of a block's responses in shard order, giving one value per key."""
    return (
        concat_column(sorted(answers, key=itemgetter("shard")), name)
        if answers
        else np.zeros(0, np.int64)
    )


@dataclass(frozen=True)
class Keys:
    """Specifies the keys that each block sends.

    ``of_block`` returns the columns of ``schema`` and an ascending ``shards`` column, each with one value per key.
    """

    blocks: DataFrame
    of_block: Callable[[Row], Row]
    schema: str


@dataclass(frozen=True)
class Routes:
    """A routing plan for a given number of full ``blocks`` and ``shards``. The plan does not affect results."""

    blocks: int
    shards: int
    fan_out: int

    @classmethod
    def of(cls, blocks: DataFrame, n_shards: int | None = None) -> "Routes":
        """Build a routing plan. The default shard count gives each shard about one block of keys."""
        n_blocks = size_in_blocks(blocks)
        return cls(
            n_blocks, n_shards or n_blocks, max(FAN_OUT.of(blocks.sparkSession), 2)
        )

    def gather(
        self, keys: Keys, merge: Callable[[list[Row]], Iterable[Row]], schema: str
    ) -> DataFrame:
        """Group messages by ``shard`` and apply ``merge`` to each group."""
        return map_groups(self.parcels(keys)[-1], "shard", merge, schema, self.shards)

    def ask(
        self,
        keys: Keys,
        handler: Callable[..., Row],
        schema: str,
        table: DataFrame | None = None,
    ) -> DataFrame:
        """Send keys to their shards and return the responses for each ``block``.

        ``handler`` maps a shard's keys to the columns of ``schema``, with one value per key. Without a ``table``, it
        receives all of the shard's keys at once. With one, it also receives the table's rows for that ``shard``, and
        processes about one block of keys per call, regardless of the corpus size relative to the table.
        """
        *relay_hops, requests = self.parcels(keys)
        request_cols = arrow_schema(keys.schema).names
        response_cols = arrow_schema(schema).names
        schema = f"shard long, sender long, {schema}"

        def respond(parcels: list[Row], *table_rows: list[Row]) -> Iterable[Row]:
            return (
                _split_responses(
                    parcels,
                    handler(_concat_messages(parcels, request_cols), *table_rows),
                )
                if parcels
                else []
            )

        if table is None:
            responses = map_groups(requests, "shard", respond, schema, self.shards)
        else:
            n_receivers = self.shards * self._lanes(1)
            responses = map_cogroups(
                requests,
                self._for_receivers(table),
                "receiver",
                respond,
                schema,
                n_receivers,
            )
        for hop in reversed(relay_hops):
            senders = hop.drop(*request_cols)
            responses = responses.withColumnRenamed("sender", "receiver")
            responses = map_cogroups(
                senders,
                responses,
                "receiver",
                partial(_relay_responses, response_cols),
                schema,
                self.blocks,
            )
        return responses.withColumnRenamed("sender", "block")

    def parcels(self, keys: Keys) -> list[DataFrame]:
        """Return the messages for each shuffle, in order. Before the last one, ``shard`` identifies a shard range."""
        (first_stride, *relay_strides), get_keys, names = (
            self._strides(),
            keys.of_block,
            arrow_schema(keys.schema).names,
        )

        def build_schema(stride: int) -> str:
            return f"shard long, sender long, n_keys long, {keys.schema}" + (
                ", shards binary" if stride > 1 else ""
            )

        def assign_receivers(parcels: DataFrame, stride: int) -> DataFrame:
            n_buckets = lit(self._lanes(stride))
            return parcels.withColumn(
                "receiver",
                col("shard") * n_buckets + pmod(xxhash64("sender"), n_buckets),
            )

        messages = map_rows(
            keys.blocks,
            lambda block: _partition_keys(
                get_keys(block), block["block"], first_stride
            ),
            build_schema(first_stride),
        )
        hops = [assign_receivers(messages, first_stride)]
        for stride in relay_strides:
            messages = map_groups(
                hops[-1],
                "receiver",
                partial(_relay_requests, names, stride),
                build_schema(stride),
                self.blocks,
            )
            hops.append(assign_receivers(messages, stride))
        return hops

    def _strides(self) -> list[int]:
        """Return the shard range size at each shuffle, using the fewest shuffles and a uniform fan-out."""
        n_hops = next(
            n_hops for n_hops in count(1) if self.fan_out**n_hops >= self.shards
        )
        radix = next(radix for radix in count(1) if radix**n_hops >= self.shards)
        return [radix**hop for hop in reversed(range(n_hops))]

    def _lanes(self, stride: int) -> int:
        """Return the number of receivers (salt buckets) that share the keys of a shard range."""
        return -(-self.blocks * stride // self.shards)

    def _for_receivers(self, table: DataFrame) -> DataFrame:
        if (n_buckets := self._lanes(1)) == 1:
            return table.withColumn("receiver", col("shard"))
        ids = table.sparkSession.range(self.shards * n_buckets)
        return lookup_join(
            ids.selectExpr("id AS receiver", f"id div {n_buckets} AS shard"),
            table,
            ["shard"],
            col("receiver"),
        )


def _take_rows(columns: Row, index: slice | np.ndarray) -> Row:
    def take(values: np.ndarray | list) -> np.ndarray | list:
        return (
            [part[index] for part in values]
            if isinstance(values, list)
            else values[index]
        )

    return {name: take(values) for name, values in columns.items()}


def _concat_messages(parcels: list[Row], names: Sequence[str]) -> Row:
    return {name: concat_column(parcels, name) for name in names}


def _partition_keys(keys: Row, sender: int, stride: int) -> Iterator[Row]:
    for shard, run in iter_runs(keys["shards"] // stride):
        yield {
            "shard": shard,
            "sender": sender,
            "n_keys": run.stop - run.start,
            **_take_rows(keys, run),
        }


def _split_responses(parcels: list[Row], answers: Row) -> Iterator[Row]:
    """Split the results for concatenated requests into one response per request."""
    for request, end in zip(
        parcels, np.cumsum([request["n_keys"] for request in parcels])
    ):
        yield {**request, **_take_rows(answers, slice(end - request["n_keys"], end))}


def _sort_by_shard(parcels: list[Row]) -> tuple[list[Row], np.ndarray]:
    """Return a relay's messages in deterministic sender order, and the indices that sort their keys by shard."""
    parcels = sorted(parcels, key=itemgetter("sender"))
    return parcels, np.argsort(concat_column(parcels, "shards"), kind="stable")


def _relay_requests(
    names: Sequence[str], stride: int, parcels: list[Row]
) -> Iterator[Row]:
    parcels, order = _sort_by_shard(parcels)
    return _partition_keys(
        _take_rows(_concat_messages(parcels, [*names, "shards"]), order),
        parcels[0]["receiver"],
        stride,
    )


def _relay_responses(
    names: Sequence[str], parcels: list[Row], answers: list[Row]
) -> Iterator[Row]:
    parcels, order = _sort_by_shard(parcels)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return _split_responses(
        parcels,
        {name: gather_responses(answers, name)[inverse_order] for name in names},
    )
