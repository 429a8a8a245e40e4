"""Compute corpus-wide word n-gram counts and join them back to the texts that contain the n-grams.

A join with one row per n-gram would shuffle many times the corpus size. Instead, texts are packed into *blocks*,
which send the sorted, pre-counted 64-bit hashes of their distinct n-grams through a square grid in two stages:

1. A *relay* handles one group of blocks and one hash range. It computes partial sums and records each sender.
2. A *reducer* sums the counts from all groups for a subrange of that range and returns the totals in request
   order. The relay distributes them to its blocks in the same way, so responses do not need to include hashes.

The grid has one cell per ``ENTRIES_PER_CELL`` words, and the fan-out and fan-in equal its side length. So the rows
per block, and the entries a task receives for even the most frequent n-gram, grow only with the square root of the
corpus size: about 5,000 at 100 TB. Hashes are processed one *band* (a top-level hash range) at a time, so the two
stages together use about as much disk as a single copy of all hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from grantmill.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    iter_text_blocks,
)
from grantmill.llm.corpus import store
from grantmill.llm.words import WHITESPACE, split_words
from grantmill.operators.joins import union_by_name
from grantmill.sources.scratch import release

BLOCK_BYTES = 3 << 20
ENTRIES_PER_CELL = 1_000_000
N_BANDS = 2

_REQUEST_SCHEMA = "asker long, shard long, hashes binary, counts binary"
_RELAY_SCHEMA = f"shard long, askers array<long>, senders binary, firsts binary, questions array<struct<{_REQUEST_SCHEMA}>>"
_RESPONSE_SCHEMA = (
    "asker long, shard long, totals binary, n_counted long, n_distinct long"
)


class HashedTextBlock(NamedTuple):
    """A block of texts: their non-text columns, the hashes of all their words, and each text's word count."""

    documents: pa.RecordBatch
    words: np.ndarray
    lengths: np.ndarray


def in_band(hashes: np.ndarray, band: int) -> np.ndarray:
    """Return a mask of the hashes that fall in ``band``, one of ``N_BANDS`` hash ranges."""
    return _hash_range_partition(hashes, N_BANDS) == band


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus tokenized on whitespace and materialized in blocks."""

    blocks: DataFrame
    grid: "Grid"

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        entries_per_cell: int = ENTRIES_PER_CELL,
    ) -> "BlockedCorpus":
        """Pack the ``text`` column into blocks. All other columns are preserved in each block's ``documents``."""
        document_schema = texts.drop("text").schema.simpleString()
        packed = texts.mapInArrow(
            lambda batches: map(_pack_block, iter_text_blocks(batches, block_bytes)),
            f"documents array<{document_schema}>, lengths array<long>, n_entries long, vocabulary binary, ids binary",
        )
        blocks = store(packed.withColumn("block", monotonically_increasing_id()))
        (n_entries,) = blocks.selectExpr("coalesce(sum(n_entries), 0)").first()
        n_cells = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            n_entries / entries_per_cell,
        )
        return cls(
            blocks, Grid(math.ceil(math.sqrt(n_cells)), np.min_scalar_type(n_entries))
        )

    def count(
        self,
        count_ngrams: Callable[[HashedTextBlock, int], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Aggregate the sorted distinct hashes and counts that ``count_ngrams`` returns for each block and band.

        A block may count at most one n-gram per word plus one per text. Returns materialized responses to pass to
        ``map``. Summing their ``n_counted`` and ``n_distinct`` columns gives the corpus-wide totals.
        """
        return union_by_name(
            [self._count_band(count_ngrams, band) for band in range(N_BANDS)]
        )

    def map(
        self,
        func: Callable[[HashedTextBlock, list[np.ndarray]], pa.Table],
        responses: Sequence[DataFrame],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block and the totals for the hashes it sent, one array per ``responses`` entry."""
        n_kinds = len(responses)
        count_type = self.grid.count_type

        def apply_to_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            block_responses = block_responses.sort_by("shard")
            totals_by_kind = (
                block_responses["totals"].filter(
                    block_responses["kind"].to_numpy() == kind
                )
                for kind in range(n_kinds)
            )
            totals = [
                get_bytes_and_offsets(packed)[0].view(count_type).astype(np.int64)
                for packed in totals_by_kind
            ]
            return func(_unpack_block(block.to_struct_array()[0]), totals)

        tagged = union_by_name(
            df.select("asker", "shard", "totals", lit(kind).alias("kind"))
            for kind, df in enumerate(responses)
        )
        return (
            self.blocks.groupBy("block")
            .cogroup(tagged.groupBy("asker"))
            .applyInArrow(apply_to_block, schema)
        )

    def _count_band(
        self,
        count_ngrams: Callable[[HashedTextBlock, int], tuple[np.ndarray, np.ndarray]],
        band: int,
    ) -> DataFrame:
        grid = self.grid

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield grid.ask(
                        row["block"].as_py(), *count_ngrams(_unpack_block(row), band)
                    )

        requests_by_relay = self.blocks.mapInArrow(
            build_requests, _REQUEST_SCHEMA
        ).groupBy("shard")
        relays = store(
            requests_by_relay.applyInArrow(
                lambda requests: grid.pass_on(requests), _RELAY_SCHEMA
            )
        )
        requests_by_reducer = relays.select(inline("questions")).groupBy("shard")
        totals = requests_by_reducer.applyInArrow(
            lambda requests: grid.settle(requests), _RESPONSE_SCHEMA
        )
        cogrouped = (
            relays.drop("questions").groupBy("shard").cogroup(totals.groupBy("asker"))
        )
        block_responses = store(
            cogrouped.applyInArrow(
                lambda relay, responses: grid.pass_back(relay, responses),
                _RESPONSE_SCHEMA,
            )
        )
        release(relays)
        return block_responses


class Grid(NamedTuple):
    """Routing and aggregation for each stage. A band has ``side`` ranges, each with ``side`` relays and ``side`` reducers."""

    side: int
    count_type: np.dtype

    def ask(
        self, block_id: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a block's requests to the relays of its group."""
        group_id = xxh3_64_intdigest(block_id.to_bytes(8)) % self.side
        return self._questions(
            block_id,
            _hash_range_partition(hashes, N_BANDS * self.side) * self.side + group_id,
            hashes,
            counts,
        )

    def pass_on(self, requests: pa.Table) -> pa.Table:
        """Aggregate a relay's input into one row with its requests to the reducers and each entry's sender, in hash order."""
        hashes, sums, order, is_run_start = self._add_up(requests)
        relay_id = requests["shard"][0].as_py()
        senders = np.repeat(
            np.arange(len(requests), dtype=np.min_scalar_type(len(requests))),
            _count_entries(requests),
        )
        reducer_requests = self._questions(
            relay_id,
            _hash_range_partition(hashes, N_BANDS * self.side**2),
            hashes,
            sums,
        )
        return pa.table(
            {
                "shard": [relay_id],
                "askers": to_list_array(requests["asker"].to_numpy(), [len(requests)]),
                "senders": [senders[order].tobytes()],
                "firsts": [np.packbits(is_run_start).tobytes()],
                "questions": to_list_array(
                    reducer_requests.to_struct_array(), [len(reducer_requests)]
                ),
            }
        )

    def settle(self, requests: pa.Table) -> pa.Table:
        """Compute a reducer's final totals and build its responses to the relays."""
        _, sums, order, is_run_start = self._add_up(requests)
        totals = np.empty(len(order), self.count_type)
        totals[order] = sums[np.cumsum(is_run_start) - 1]
        stats = sums.sum(), np.count_nonzero(sums)
        return _build_responses(
            requests["shard"][0].as_py(),
            requests["asker"].to_numpy(),
            totals,
            _count_entries(requests),
            *stats,
        )

    def pass_back(self, relay: pa.Table, responses: pa.Table) -> pa.Table:
        """Build a relay's responses to its blocks from the reducers' responses."""
        (relay_state,) = relay.to_pylist()
        senders = np.frombuffer(
            relay_state["senders"], np.min_scalar_type(len(relay_state["askers"]))
        )
        is_run_start = np.unpackbits(
            np.frombuffer(relay_state["firsts"], np.uint8), count=len(senders)
        )
        sums = get_bytes_and_offsets(responses.sort_by("shard")["totals"])[0].view(
            self.count_type
        )
        totals = sums[np.cumsum(is_run_start, dtype=np.int64) - 1][
            np.argsort(senders, kind="stable")
        ]
        stats = (
            responses[name].to_numpy().sum() for name in ("n_counted", "n_distinct")
        )
        return _build_responses(
            relay_state["shard"],
            relay_state["askers"],
            totals,
            np.bincount(senders),
            *stats,
        )

    def _add_up(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct hashes, their summed counts, the entries' sort order and a mask of each hash's first entry."""
        hashes = get_bytes_and_offsets(requests["hashes"])[0].view(np.uint64)
        # Each request is already sorted, so a stable sort only has to merge the runs.
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        counts = get_bytes_and_offsets(requests["counts"])[0].view(self.count_type)[
            order
        ]
        is_run_start = run_start_mask(hashes)
        return (
            hashes[is_run_start],
            np.add.reduceat(
                counts, np.flatnonzero(is_run_start), dtype=self.count_type
            ),
            order,
            is_run_start,
        )

    def _questions(
        self,
        requester_id: int,
        shards: np.ndarray,
        hashes: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        offsets = np.append(np.flatnonzero(run_start_mask(shards)), len(shards))
        return pa.record_batch(
            {
                "asker": np.full(len(offsets) - 1, requester_id),
                "shard": shards[offsets[:-1]],
                "hashes": to_binary_array(hashes, offsets),
                "counts": to_binary_array(
                    counts.astype(self.count_type, copy=False), offsets
                ),
            }
        )


def _hash_range_partition(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign each hash to one of ``n_partitions`` equal ranges. Ranges for a multiple of ``n_partitions`` nest in these."""
    return (((hashes >> 32) * n_partitions) >> 32).view(np.int64)


def _count_entries(requests: pa.Table) -> np.ndarray:
    return pc.binary_length(requests["hashes"]).to_numpy() // 8


def _pack_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(texts["text"], WHITESPACE)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return pa.record_batch(
        {
            "documents": to_list_array(
                texts.drop_columns("text").to_struct_array(), [len(texts)]
            ),
            "lengths": to_list_array(words.lengths, [len(texts)]),
            "n_entries": [len(words.ids) + len(texts)],
            "vocabulary": [hashes.tobytes()],
            # Byte-stream split: group the bytes by position so that the high-order bytes compress to almost nothing.
            "ids": [words.ids.view(np.uint8).reshape(-1, 4).T.tobytes()],
        }
    )


def _unpack_block(row: pa.StructScalar) -> HashedTextBlock:
    ids = (
        np.frombuffer(row["ids"].as_buffer(), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view(np.int32)
    )
    words = np.frombuffer(row["vocabulary"].as_buffer(), np.uint64)[ids]
    return HashedTextBlock(
        pa.RecordBatch.from_struct_array(row["documents"].values),
        words,
        row["lengths"].values.to_numpy(),
    )


def _build_responses(
    shard: int,
    requester_ids: Sequence[int],
    totals: np.ndarray,
    n_entries: np.ndarray,
    n_counted: int,
    n_distinct: int,
) -> pa.Table:
    """Split ``totals`` into one row per requester. Only the first row carries ``n_counted`` and ``n_distinct``."""
    is_first_row = np.arange(len(requester_ids)) == 0
    return pa.table(
        {
            "asker": requester_ids,
            "shard": np.full(len(requester_ids), shard),
            "totals": to_binary_array(totals, lengths_to_offsets(n_entries)),
            "n_counted": is_first_row * int(n_counted),
            "n_distinct": is_first_row * int(n_distinct),
        }
    )
