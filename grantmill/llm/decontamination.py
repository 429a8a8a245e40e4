"""Detect benchmark contamination in a training corpus using suffix arrays over the corpus.

The training text is split into *shards* of a few megabytes. Each shard's suffix array is built once, in the task
that reads it. Every suffix of every benchmark item is searched in every shard, so the search needs no shuffle. The
benchmark is stored in parts of a few megabytes that each task reads sequentially, so regardless of benchmark size
the corpus is scanned once and no machine holds the whole benchmark. Tasks read the parts through Arrow, from under
``spark.checkpoint.dir``.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. The benchmark has the columns
``item_id`` and ``text``. Rows with the same ``item_id`` form one item, and a null id is treated as ``""``.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, size, struct

from grantmill.llm.arrays import (
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    segment_ids_at,
    segment_ids,
    concat_ranges,
    run_start_mask,
    iter_text_blocks,
)
from grantmill.llm.corpus import (
    LARGE_ROW_WRITE_OPTIONS,
    resolve_file_system,
    select_texts,
    workspace,
)
from grantmill.llm.suffix_search import extend_matches, narrow_suffix_ranges
from grantmill.llm.suffix_sorting import sort_suffixes
from grantmill.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from grantmill.sources.parquet import write_parquet
from grantmill.sources.scratch import create_scratch_folder

PART_BYTES = 4 << 20

_SHARD_BYTES = 4 << 20
# Most suffixes stop matching after a few words. Matches that reach this length are extended by doubling.
_SINGLE_STEPS = 8
_PART_SCHEMA = "item_ids array<string>, vocabulary array<binary>, ids array<int>, lengths array<long>"
_HITS_SCHEMA = "n_words long, hit_words array<int>, items array<string>, longest_match long, match_word long, match_item string"
_MATCHES_SCHEMA = (
    "item_id string, item_word long, n_words long, doc_id long, doc_word long"
)
_PAIRS_SCHEMA = pa.schema({"text": pa.int64(), "item": pa.string()})
_LONGEST_MATCH_SCHEMA = pa.schema(
    {"text": pa.int64(), "length": pa.int64(), "word": pa.int64(), "item": pa.string()}
)


class _BenchmarkPart(NamedTuple):
    """A benchmark part, sorted by item id and encoded with one shard's vocabulary.

    Symbol 0 never matches. It terminates each item and replaces out-of-vocabulary words.
    """

    ids: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray


class _SearchStep(NamedTuple):
    """The item suffixes whose first ``n_words`` words occur in a shard, with the suffix array range of each."""

    n_words: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _ShardIndex:
    """A word-level suffix array over a shard. Each text ends with a unique sentinel, so matches never span texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_words(texts, NOT_ALPHANUMERIC)
        sentinels = len(words.vocabulary) + np.arange(len(texts))
        self.symbols = np.insert(words.ids, np.cumsum(words.lengths), sentinels) + 1
        self.offsets = lengths_to_offsets(words.lengths + 1)
        self.suffix_array, _ = sort_suffixes(self.symbols)

    def parts(self, folder: str) -> Iterator[_BenchmarkPart]:
        """Yield the benchmark parts stored in ``folder``, encoded with this shard's vocabulary."""
        for ids, words in _read_benchmark_parts(folder):
            encoded = (
                pc.index_in(words.vocabulary, self.words.vocabulary)
                .fill_null(-1)
                .to_numpy()[words.ids]
                + 1
            )
            yield _BenchmarkPart(
                ids,
                np.insert(encoded, np.cumsum(words.lengths), 0),
                lengths_to_offsets(words.lengths + 1),
            )

    def search(self, items: _BenchmarkPart, max_words: int) -> Iterator[_SearchStep]:
        """Narrow each item suffix's range by binary search, one word at a time, until none match or ``max_words``."""
        suffixes = np.flatnonzero(items.symbols)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.symbols))
        for depth in range(max_words):
            targets = items.symbols[suffixes + depth]
            low, high = narrow_suffix_ranges(
                self.symbols,
                self.suffix_array,
                targets,
                np.full_like(low, depth),
                low,
                high,
            )
            has_match = low < high
            if not has_match.any():
                return
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            yield _SearchStep(depth + 1, suffixes, low, high)

    def occurrences(
        self, step: _SearchStep, selection: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions in the selected suffixes' distinct ranges, the range sizes and each suffix's range id."""
        low, first_indices, range_ids = np.unique(
            step.low[selection], return_index=True, return_inverse=True
        )
        sizes = step.high[selection][first_indices] - low
        return self.suffix_array[concat_ranges(low, sizes)], sizes, range_ids


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Measure each row's overlap with the benchmark. Duplicate rows get identical results.

    A word is a *hit* if it is part of an exact match of ``window`` consecutive words of an item, or of an entire
    shorter item. Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions), ``items`` (the matching item
    ids, as sorted strings), ``longest_match`` (the longest match's length in words), ``match_word`` and
    ``match_item`` (its start position and item id; ties go to the leftmost, then the smallest id; null if there is
    no match) and ``contaminated`` (true if at least one word and at least ``min_percent`` of all words are hits).
    Texts and items without words never match.
    """
    flagged = _judge(select_texts(docs), benchmark, window, min_percent, part_bytes)
    return flagged.select("doc_id", "hits.*", "contaminated")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag as contaminated."""
    flagged = _judge(
        select_texts(docs, row=struct("*")), benchmark, window, min_percent, part_bytes
    )
    return flagged.where("NOT contaminated").select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, *, part_bytes: int = PART_BYTES
) -> DataFrame:
    """For each suffix of each item, find its longest prefix that occurs in the corpus and where it occurs.

    Returns ``item_id``, ``item_word``, ``n_words``, ``doc_id`` and ``doc_word``, with zero-based word positions. Ties
    go to the smallest ``doc_id``, then the leftmost position. Suffixes without a match are omitted.
    """
    with workspace(docs.sparkSession) as store_result:
        search = partial(
            _find_longest_matches_in_shards,
            folder=_write_benchmark_parts(benchmark, part_bytes),
        )
        best = F.min(
            struct((-col("n_words")).alias("rank"), "n_words", "doc_id", "doc_word")
        ).alias("best")
        by_suffix = (
            select_texts(docs)
            .mapInArrow(search, _MATCHES_SCHEMA)
            .groupBy("item_id", "item_word")
            .agg(best)
        )
        return store_result(
            by_suffix.select("item_id", "item_word", "best.*").drop("rank")
        )


def _write_benchmark_parts(benchmark: DataFrame, part_bytes: int) -> str:
    """Write the tokenized items to Parquet, about ``part_bytes`` of text per row, and return the output folder."""
    normalized = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
    )
    items = normalized.where("text != ''")
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0

    def pack_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, part_bytes):
            block = block.sort_by("item_id")
            arrays = {
                "item_ids": block["item_id"],
                **split_words(block["text"], NOT_ALPHANUMERIC)._asdict(),
            }
            yield pa.record_batch(
                {
                    name: to_list_array(values, [len(values)])
                    for name, values in arrays.items()
                }
            )

    folder = (create_scratch_folder(benchmark.sparkSession) / "parts").qualified_path()
    parts = (
        items.distinct()
        .coalesce(1 + n_bytes // part_bytes)
        .mapInArrow(pack_parts, _PART_SCHEMA)
    )
    write_parquet(parts, folder, options=LARGE_ROW_WRITE_OPTIONS)
    return folder


def _read_benchmark_parts(folder: str) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
    fs, path = resolve_file_system(folder)
    for file_info in fs.get_file_info(FileSelector(path)):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=fs) as parquet_file:
                for part in parquet_file.iter_batches(batch_size=1, use_threads=False):
                    item_ids, vocabulary, ids, lengths = (
                        column.flatten() for column in part.columns
                    )
                    yield item_ids, TokenizedTexts(
                        vocabulary, ids.to_numpy(), lengths.to_numpy()
                    )


def _judge(
    texts: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    part_bytes: int,
) -> DataFrame:
    """Add the ``hits`` struct column and the ``contaminated`` flag."""
    if window < 1:
        raise ValueError("window must be at least 1")
    search = partial(
        _find_hits_in_shard,
        folder=_write_benchmark_parts(benchmark, part_bytes),
        window=window,
    )
    with_hits = texts.withColumn(
        "hits", map_blocks(col("text"), search, _HITS_SCHEMA, _SHARD_BYTES)
    )
    n_hits = size("hits.hit_words").cast("long")
    return with_hits.withColumn(
        "contaminated",
        (n_hits > 0) & (100 * n_hits >= min_percent * col("hits.n_words")),
    )


def _find_hits_in_shard(texts: pa.Array, folder: str, window: int) -> pa.StructArray:
    shard = _ShardIndex(texts)
    ends = np.zeros(len(shard.symbols), np.int64)
    pairs = _PAIRS_SCHEMA.empty_table()
    longest = _LONGEST_MATCH_SCHEMA.empty_table()
    for items in shard.parts(folder):
        lengths, item_suffixes, pair_tables = _match_windows(shard, items, window)
        starts = np.flatnonzero(lengths)
        ends[starts] = np.maximum(ends[starts], starts + lengths[starts])
        pairs = _distinct(pa.concat_tables([pairs, *pair_tables]))
        text_ids = segment_ids_at(shard.offsets, starts)
        item_ids = items.ids.take(segment_ids_at(items.offsets, item_suffixes[starts]))
        matches = pa.table(
            [text_ids, lengths[starts], starts - shard.offsets[text_ids], item_ids],
            schema=_LONGEST_MATCH_SCHEMA,
        )
        longest = _get_longest_match_per_text(pa.concat_tables([longest, matches]))

    pairs = pairs.sort_by([("text", "ascending"), ("item", "ascending")])
    hits = np.flatnonzero(np.maximum.accumulate(ends) > np.arange(len(ends)))
    text_ids = segment_ids_at(shard.offsets, hits)
    count_per_text = partial(np.bincount, minlength=len(texts))
    longest = longest.take(pc.index_in(np.arange(len(texts)), longest["text"]))
    columns = {
        "n_words": shard.words.lengths,
        "hit_words": to_list_array(
            (hits - shard.offsets[text_ids]).astype(np.int32), count_per_text(text_ids)
        ),
        "items": to_list_array(
            pairs["item"].combine_chunks(), count_per_text(pairs["text"].to_numpy())
        ),
        "longest_match": longest["length"].combine_chunks().fill_null(0),
        "match_word": longest["word"].combine_chunks(),
        "match_item": longest["item"].combine_chunks(),
    }
    return pa.record_batch(columns).to_struct_array()


def _match_windows(
    shard: _ShardIndex, items: _BenchmarkPart, window: int
) -> tuple[np.ndarray, np.ndarray, list[pa.Table]]:
    """Find the occurrences of the items' word windows in a shard.

    Returns, for each shard position, the length of the longest match that starts there and covers a window (0 if
    none) and the first item suffix with that match. Also returns tables of matching (``text``, ``item``) pairs.
    """
    sizes = np.diff(items.offsets)
    item_indices = segment_ids(sizes)
    window_sizes = np.repeat(np.minimum(sizes - 1, window), sizes)
    (lengths, item_suffixes), pair_tables = (
        np.zeros((2, len(shard.symbols)), np.int64),
        [],
    )
    for step in shard.search(items, window):
        if not (is_full_window := window_sizes[step.suffixes] == step.n_words).any():
            continue
        suffixes, (positions, counts, range_ids) = step.suffixes[
            is_full_window
        ], shard.occurrences(step, is_full_window)
        if step.n_words == window:
            matches = extend_matches(
                items.symbols, suffixes, shard.symbols, positions, window
            )
        else:
            matches = step.n_words, np.repeat(
                suffixes[np.unique(range_ids, return_index=True)[1]], counts
            )
        lengths[positions], item_suffixes[positions] = matches
        text_ranges = _distinct(
            pa.table(
                {
                    "range": segment_ids(counts),
                    "text": segment_ids_at(shard.offsets, positions),
                }
            )
        )
        item_ranges = _distinct(
            pa.table(
                {"range": range_ids, "item": items.ids.take(item_indices[suffixes])}
            )
        )
        pair_tables.append(
            text_ranges.join(item_ranges, "range", use_threads=False).drop_columns(
                "range"
            )
        )
    return lengths, item_suffixes, pair_tables


def _get_longest_match_per_text(matches: pa.Table) -> pa.Table:
    ordered = matches.sort_by(
        [
            (name, "descending" if name == "length" else "ascending")
            for name in _LONGEST_MATCH_SCHEMA.names
        ]
    )
    return ordered.filter(run_start_mask(ordered["text"].to_numpy()))


def _find_longest_matches_in_shards(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _SHARD_BYTES):
        block = block.sort_by("doc_id")
        shard = _ShardIndex(block["text"])
        for items in shard.parts(folder):
            n_words, match_starts = np.zeros((2, len(items.symbols)), np.int64)
            for step in shard.search(items, _SINGLE_STEPS):
                positions, sizes, range_ids = shard.occurrences(step, slice(None))
                if step.n_words == _SINGLE_STEPS:
                    matches = extend_matches(
                        shard.symbols,
                        positions,
                        items.symbols,
                        step.suffixes,
                        _SINGLE_STEPS,
                    )
                else:
                    matches = (
                        step.n_words,
                        np.minimum.reduceat(positions, lengths_to_offsets(sizes)[:-1])[
                            range_ids
                        ],
                    )
                n_words[step.suffixes], match_starts[step.suffixes] = matches
            text_ids = segment_ids_at(shard.offsets, match_starts)
            sizes = np.diff(items.offsets)
            columns = {
                "item_id": items.ids.take(segment_ids(sizes)),
                "item_word": concat_ranges(0, sizes),
                "n_words": n_words,
                "doc_id": block["doc_id"].take(text_ids),
                "doc_word": match_starts - shard.offsets[text_ids],
            }
            yield pa.record_batch(columns).filter(n_words > 0)


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
