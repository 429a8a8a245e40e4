"""Exact substring deduplication: remove long repeated byte strings using suffix sorting.

A *window* is the first ``min_bytes`` of a suffix. Shuffling each window separately would shuffle hundreds of
times the corpus size, so windows are grouped first:

1. Each window is bucketed by its minimizer, the q-gram in it with the smallest hash. Identical windows therefore
   share a bucket. Most adjacent windows do too, and are merged into one contiguous *piece* of text.
2. A piece whose minimizer occurs only once contains no repeated window, so its bytes are never shuffled.
3. The remaining buckets are distributed across tasks, which sort the suffixes of their pieces by bucket-pointer
   refinement to a depth of ``min_bytes``. Windows that still share a pointer are duplicates.
4. In a skewed bucket (too large for one task, e.g. boilerplate in every document), identical pieces are
   deduplicated first. The distinct pieces are reprocessed with longer q-grams, up to the full window length.

Hashes are only used for partitioning. Duplicates are detected by comparing bytes, so the result is exact.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, struct, xxhash64

from grantmill.llm.arrays import (
    to_binary_array,
    iter_block_slices,
    chain_hashes,
    get_bytes_and_offsets,
    lengths_to_offsets,
    segment_ids_at,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
    iter_text_blocks,
)
from grantmill.llm.corpus import (
    DOC_KEY,
    store,
    store_and_count,
    select_texts,
    workspace,
)
from grantmill.llm.spans import remove_spans, group_spans_by_document
from grantmill.llm.suffix_sorting import sort_suffixes
from grantmill.operators.joins import semi_join, match, union_by_name
from grantmill.sources.scratch import release

_BLOCK_BYTES = 1 << 20
_CACHED_WINDOWS = 1 << 15
_NARROWING_FACTOR = 12
_PIECE_KEY = [*DOC_KEY, "start"]
_PIECE_BOUNDS_SCHEMA = "doc_id long, text_hash int, start int, first int, last int, bucket long, n_grams int"
_PIECES_SCHEMA = (
    "doc_id long, text_hash int, start int, bucket long, crowded boolean, text binary"
)
_SPANS_SCHEMA = "doc_id long, text_hash int, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, *, bucket_pieces: int = 256
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never span
    two documents. Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` spans,
    and the ``kept`` bytes of the UTF-8 text, which may be cut in the middle of a multi-byte character.

    Texts shorter than ``min_bytes`` are unchanged, and duplicate rows count as repeats of each other. A bucket with
    more than ``bucket_pieces`` pieces is treated as skewed; this threshold does not affect the result.
    """
    if min(min_bytes, bucket_pieces) < 1:
        raise ValueError("min_bytes and bucket_pieces must be at least 1")
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as store_result:
        pending = texts.select(
            *DOC_KEY, lit(0).alias("start"), col("text").cast("binary")
        )
        span_dfs = []
        for gram_bytes in _qgram_lengths(min_bytes):
            pieces = _find_candidate_pieces(
                pending, min_bytes, gram_bytes, bucket_pieces
            )
            span_dfs.append(
                _find_repeated_spans(
                    pieces.where("NOT crowded"), min_bytes, 2 * bucket_pieces
                )
            )
            skewed = pieces.where("crowded")
            distinct, n_distinct = store_and_count(
                skewed.groupBy("text").agg(
                    F.min(struct(*_PIECE_KEY)).alias("place"),
                    count("*").alias("n_copies"),
                )
            )
            if not n_distinct:
                break
            duplicates = semi_join(skewed, distinct.where("n_copies > 1"), ["text"])
            span_dfs.append(
                store(duplicates.selectExpr(*_PIECE_KEY, "start + length(text) AS end"))
            )
            release(pieces)
            pending = distinct.select("place.*", "text")
        spans = store_result(group_spans_by_document(union_by_name(span_dfs)))
    return remove_spans(texts, spans)


def _qgram_lengths(min_bytes: int) -> Iterator[int]:
    """Yield increasing q-gram lengths, from about a quarter of the window to the full window."""
    grams_per_window = min_bytes - min_bytes // 4
    while grams_per_window > 1:
        yield min_bytes - grams_per_window + 1
        grams_per_window //= _NARROWING_FACTOR
    yield min_bytes


def _find_candidate_pieces(
    texts: DataFrame, min_bytes: int, gram_bytes: int, skew_threshold: int
) -> DataFrame:
    """Materialize and return the pieces whose minimizer occurs more than once."""
    bounds = store(
        texts.mapInArrow(
            partial(_find_piece_bounds, min_bytes=min_bytes, gram_bytes=gram_bytes),
            _PIECE_BOUNDS_SCHEMA,
        )
    )
    bucket_sizes = (
        bounds.groupBy("bucket").agg(F.sum("n_grams").alias("n")).where("n > 1")
    )
    candidates = match(
        bounds,
        bucket_sizes.select("bucket", (col("n") > skew_threshold).alias("crowded")),
        ["bucket"],
    )
    bounds_agg = collect_set(struct("first", "last", "bucket", "crowded")).alias("cuts")
    bounds_by_text = store(candidates.groupBy(*_PIECE_KEY).agg(bounds_agg))
    release(bounds)
    return store(
        texts.join(bounds_by_text, _PIECE_KEY).mapInArrow(
            _extract_pieces, _PIECES_SCHEMA
        )
    )


def _find_repeated_spans(
    pieces: DataFrame, min_bytes: int, pieces_per_group: int
) -> DataFrame:
    """Materialize and return the repeated spans. Buckets are small, so many are sorted together in one group."""
    n_groups = 1 + pieces.count() // pieces_per_group
    groups = pieces.select(
        *_PIECE_KEY, "text", pmod(xxhash64("bucket"), lit(n_groups)).alias("lot")
    ).groupBy("lot")
    return store(
        groups.applyInArrow(
            lambda group: _find_repeats_in_group(group, min_bytes), _SPANS_SCHEMA
        )
    )


def _find_piece_bounds(
    batches: Iterable[pa.RecordBatch], min_bytes: int, gram_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's ``first`` and ``last`` byte offsets, its ``bucket``, and its minimizer occurrence count."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        data, offsets = get_bytes_and_offsets(block["text"])
        n_windows = len(data) - min_bytes + 1
        if n_windows < 1:
            continue
        change_points, hashes = _find_minimizers(data, min_bytes, gram_bytes)
        first = sorted_distinct(
            np.concatenate((change_points, offsets[offsets < n_windows]))
        )
        row, bucket = (
            segment_ids_at(offsets, first),
            hashes[segment_ids_at(change_points, first)],
        )
        # In periodic text each window has its own occurrence of the same minimizer; merge nearby ones into one piece.
        chunk_id = (first - offsets[row]) // min(gram_bytes, min_bytes - gram_bytes + 1)
        run_starts = np.flatnonzero(
            run_start_mask(row) | run_start_mask(bucket) | run_start_mask(chunk_id)
        )
        n_grams, first, row, bucket = (
            np.diff(run_starts, append=len(first)),
            first[run_starts],
            row[run_starts],
            bucket[run_starts],
        )
        end = np.minimum(
            np.append(first[1:], n_windows) + min_bytes - 1, offsets[row + 1]
        )
        bounds = {
            "first": (first - offsets[row]).astype(np.int32),
            "last": (end - 1 - offsets[row]).astype(np.int32),
            "bucket": bucket.view(np.int64),
            "n_grams": n_grams.astype(np.int32),
        }
        yield pa.record_batch(
            {name: block[name].take(row) for name in _PIECE_KEY} | bounds
        ).filter(end - first >= min_bytes)


def _find_minimizers(
    data: np.ndarray, min_bytes: int, gram_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer changes, and the hash of each new minimizer."""
    change_points, minimizer_hashes = [], []
    previous = None
    for base in range(0, len(data) - min_bytes + 1, _CACHED_WINDOWS):
        chunk = data[base : base + _CACHED_WINDOWS + min_bytes - 1]
        hashes = _sliding_reduce(chain_hashes, chunk.astype(np.uint64), gram_bytes)
        # Replace the low 32 bits with the position, so ties between equal q-grams resolve to the leftmost.
        sort_keys = hashes >> 32 << 32 | np.arange(
            base, base + len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_reduce(np.minimum, sort_keys, min_bytes - gram_bytes + 1)
        is_new = run_start_mask(min_keys)
        is_new[0], previous = min_keys[0] != previous, min_keys[-1]
        change_points.append(base + np.flatnonzero(is_new))
        minimizer_hashes.append(hashes[min_keys[is_new].astype(np.uint32) - base])
    return np.concatenate(change_points), np.concatenate(minimizer_hashes)


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves in the final step may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _extract_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        data, offsets = get_bytes_and_offsets(block["text"])
        rows = pc.list_parent_indices(block["cuts"]).to_numpy()
        bounds = block["cuts"].flatten()
        starts = bounds.field("first").to_numpy()
        lengths = bounds.field("last").to_numpy() - starts + 1
        for batch_slice in iter_block_slices(lengths, _BLOCK_BYTES):
            row, start, length = (
                rows[batch_slice],
                starts[batch_slice],
                lengths[batch_slice],
            )
            pieces = {
                "start": block["start"].to_numpy()[row] + start,
                "bucket": bounds.field("bucket")[batch_slice],
                "crowded": bounds.field("crowded")[batch_slice],
                "text": to_binary_array(
                    data[concat_ranges(offsets[row] + start, length)],
                    lengths_to_offsets(length),
                ),
            }
            yield pa.record_batch(
                {name: block[name].take(row) for name in DOC_KEY} | pieces
            )


def _find_repeats_in_group(group: pa.Table, min_bytes: int) -> pa.Table:
    """Return one span for each piece that contains a repeated window.

    All windows of a piece overlap, so the first and last repeated windows bound a single span.
    """
    encoded = group["text"].combine_chunks().dictionary_encode()
    piece_ids = encoded.indices.to_numpy()
    data, offsets = get_bytes_and_offsets(encoded.dictionary)
    _, pointers = sort_suffixes(data.astype(np.int16) + 1, min_bytes)

    n_windows = np.diff(offsets) - min_bytes + 1
    buckets = pointers[concat_ranges(offsets[:-1], n_windows)]
    is_repeated = (
        np.bincount(buckets, np.repeat(np.bincount(piece_ids), n_windows))[buckets] > 1
    )
    window_idx = concat_ranges(0, n_windows).astype(np.int32)
    piece_offsets = lengths_to_offsets(n_windows)[:-1]
    first = np.minimum.reduceat(
        np.where(is_repeated, window_idx, min_bytes), piece_offsets
    )[piece_ids]
    last = np.maximum.reduceat(np.where(is_repeated, window_idx, -1), piece_offsets)[
        piece_ids
    ]
    start = group["start"].to_numpy()
    spans = {"start": start + first, "end": start + last + min_bytes}
    return pa.table({name: group[name] for name in DOC_KEY} | spans).filter(last >= 0)
