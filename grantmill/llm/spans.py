"""Remove byte ranges from texts. A *span* is the half-open interval ``[start, end)``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from grantmill.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    iter_text_blocks,
)
from grantmill.llm.corpus import DOC_KEY

_BLOCK_BYTES = 4 << 20
_SPAN_REMOVAL_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans into the array ``spans``. A document has no more spans than bytes."""
    return spans.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans``, as returned by ``group_spans_by_document``, from the texts.

    Returns ``doc_id``, ``n_bytes``, ``n_removed`` (bytes), ``removed`` (the sorted spans, with adjacent or
    overlapping ones merged) and ``kept`` (the remaining bytes).
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans_in_block, iter_text_blocks(batches, _BLOCK_BYTES))

    return texts.join(spans, DOC_KEY, "left").mapInArrow(
        process_batches, _SPAN_REMOVAL_SCHEMA
    )


def _remove_spans_in_block(block: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(block["text"])
    row, start, end = _merge_spans(block["spans"], offsets)
    bounds = np.concatenate(([0], np.column_stack((start, end)).ravel(), [len(data)]))
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    n_removed = np.bincount(row, end - start, len(block)).astype(np.int64)
    removed = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "removed": to_list_array(removed, np.bincount(row, minlength=len(block))),
            "kept": to_binary_array(
                data[keep_mask], offsets - lengths_to_offsets(n_removed)
            ),
        }
    )


def _merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans and return each one's row, start and end, relative to the block."""
    row, flat_spans = pc.list_parent_indices(spans).to_numpy(), spans.flatten()
    start, end = (
        flat_spans.field(name).to_numpy() + offsets[row] for name in ("start", "end")
    )
    order = np.argsort(start)
    row, start, end = row[order], start[order], np.maximum.accumulate(end[order])
    is_new_span = run_start_mask(row) | (start > np.roll(end, 1))
    return row[is_new_span], start[is_new_span], end[np.roll(is_new_span, -1)]
