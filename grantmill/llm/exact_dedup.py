"""Exact deduplication by sorting texts and comparing the full content of adjacent rows."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    substring,
)

from grantmill.llm.corpus import (
    DOC_KEY,
    filter_documents_by_key,
    store,
    select_texts,
    workspace,
)
from grantmill.llm.words import WHITESPACE
from grantmill.operators.joins import left_join, match

_SPLITTER_BYTES = 64
_PASSTHROUGH_COLUMNS = ["doc_id", "text_hash", "text_sha256", "place"]
_SCAN_SCHEMA = (
    "doc_id long, text_hash int, text_sha256 string, place long, run long, edge binary"
)


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and select one row to keep per group.

    The row with the longest original text is kept, with ties going to the smallest ``doc_id``. For each row,
    returns ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept``, and the ``text_sha256`` of the
    normalized content. Null, empty and blank texts form one group. At most one of several identical rows is kept.

    Rows are range-partitioned on sampled boundaries, and each partition is sorted, spilling to disk if needed.
    To keep the boundaries small, the partition key is a content prefix, the digest instead of the remaining bytes,
    and the tie-breakers. A large duplicate group can therefore span several partitions. Such groups are merged
    by comparing the content of each partition's first and last rows.
    """
    content = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE.decode(), col("text")
    )
    tie_breakers = [desc("n_chars"), *DOC_KEY]
    ordered = (
        select_texts(docs)
        .select(
            *DOC_KEY,
            length("text").alias("n_chars"),
            content.cast("binary").alias("content")
        )
        .withColumns(
            {
                "lead": substring("content", 1, _SPLITTER_BYTES),
                "text_sha256": sha2("content", 256),
            }
        )
        .repartitionByRange("lead", "text_sha256", *tie_breakers)
        .sortWithinPartitions("lead", "text_sha256", "content", *tie_breakers)
        .withColumn("place", monotonically_increasing_id())
    )
    with workspace(docs.sparkSession) as store_result:
        scanned = store(
            ordered.select(*_PASSTHROUGH_COLUMNS, "content").mapInArrow(
                _compare_adjacent_rows, _SCAN_SCHEMA
            )
        )
        boundary_rows = scanned.where("edge IS NOT NULL")
        merged_runs = boundary_rows.select(
            "run", F.min("run").over(Window.partitionBy("edge")).alias("head")
        ).distinct()
        labeled = left_join(scanned.drop("edge"), merged_runs, ["run"]).withColumn(
            "head", coalesce("head", "run")
        )
        aggregations = min_by("doc_id", "place").alias("keep_id"), count("*").alias(
            "group_size"
        )
        grouped = match(labeled, labeled.groupBy("head").agg(*aggregations), ["head"])
        return store_result(
            grouped.selectExpr(
                *DOC_KEY, "keep_id", "group_size", "place = head AS kept", "text_sha256"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``group_exact_duplicates`` marks as ``kept``."""
    return filter_documents_by_key(docs, group_exact_duplicates(docs).where("kept"))


def _compare_adjacent_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set ``run`` on each row of a sorted partition to the ``place`` of the first row with the same content.

    Only the first and last rows of the partition retain their content, in the ``edge`` column.
    """
    batches = (batch for batch in batches if len(batch))
    prev_content, run_id = None, 0
    batch = next(batches, None)
    while batch is not None:
        next_batch = next(batches, None)
        content = batch["content"]
        is_run_start = np.append(
            content[0].as_py() != prev_content, pc.not_equal(content[1:], content[:-1])
        )
        run_ids = np.maximum.accumulate(np.where(is_run_start, batch["place"], run_id))
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = prev_content is None
        is_boundary[-1] |= next_batch is None
        boundary_content = content.take(
            pa.array(np.arange(len(batch)), mask=~is_boundary)
        )
        yield batch.select(_PASSTHROUGH_COLUMNS).append_column(
            "run", pa.array(run_ids)
        ).append_column("edge", boundary_content)
        batch, prev_content, run_id = next_batch, content[-1].as_py(), run_ids[-1]
