"""Deduplicate passages across a corpus by detecting repeated runs of sentences."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh3_128_digest

from grantmill.llm.arrays import iter_text_blocks
from grantmill.llm.corpus import DOC_KEY, store, select_texts, workspace
from grantmill.llm.spans import remove_spans, group_spans_by_document
from grantmill.operators.joins import match

# Terminators end a sentence when followed by whitespace, optionally with closing quotes or markup in between.
# Hard breaks end a sentence regardless of what follows.
_TERMINATORS = ".!?…؟।"
_CLOSING_MARKS = [mark for mark in punctuation + "“”‘’«»" if mark not in _TERMINATORS]
_HARD_BREAKS = "\n。！？"

_TERMINATOR_SUFFIX = rf"(?:{'|'.join(map(re.escape, _CLOSING_MARKS))})*?\s"
_ENDINGS = [
    *(re.escape(terminator) + _TERMINATOR_SUFFIX for terminator in _TERMINATORS),
    *_HARD_BREAKS,
]
_SENTENCE_END = re.compile(rf"(?:{'|'.join(_ENDINGS)})\s*".encode())
_BLOCK_BYTES = 2 << 20
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUNS_SCHEMA = "doc_id long, text_hash int, hash_high long, hash_low long, start int, end int, said_before boolean"


@dataclass(frozen=True)
class SentenceRunConfig:
    """Settings that define which runs of consecutive sentences are compared.

    A run of ``n_sentences`` starts at every sentence. Very short sentences match by chance, so the run is extended
    until it has ``min_words``. A duplicate passage may also be just one or two long sentences, so fewer sentences
    also count as a run if they have at least ``long_words``.
    """

    n_sentences: int = 3
    min_words: int = 20
    long_words: int = 40

    def __post_init__(self) -> None:
        if min(self.n_sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a run needs at least one sentence and one word")

    def runs(self, text: bytes) -> Iterator[tuple[bytes, int, int]]:
        """Yield the 128-bit hash and the start and end byte offsets of each run in ``text``, from left to right."""
        bounds = [
            0,
            *(
                boundary.end()
                for boundary in _SENTENCE_END.finditer(
                    text, len(text) - len(text.lstrip())
                )
            ),
        ]
        if bounds[-1] < len(text):
            bounds.append(len(text))
        lowered = text.lower()
        words = [lowered[start:end].split() for start, end in pairwise(bounds)]
        sentences = list(map(b" ".join, words))
        word_offsets = list(accumulate(map(len, words), initial=0))
        for first, word_offset in enumerate(word_offsets[:-1]):
            default_stop = max(
                first + self.n_sentences,
                bisect_left(word_offsets, word_offset + self.min_words, first),
            )
            long_run_stop = bisect_left(
                word_offsets, word_offset + self.long_words, first
            )
            for stop in range(
                min(default_stop, long_run_stop), min(default_stop, len(sentences)) + 1
            ):
                yield xxh3_128_digest(b"\n".join(sentences[first:stop])), bounds[
                    first
                ], bounds[stop]


def remove_repeated_sentences(
    docs: DataFrame, config: SentenceRunConfig = SentenceRunConfig()
) -> DataFrame:
    """Remove every sentence in a run that already occurred in a smaller ``doc_id`` or earlier in the same text.

    A sentence ends at a line break, full stop, question mark or exclamation mark, and includes any trailing
    quotes, markup and whitespace. Runs are compared after normalizing whitespace and ASCII case.

    Returns ``doc_id``, ``n_bytes``, ``n_removed`` (bytes), the ``removed`` byte spans and the remaining ``text``,
    which may be empty, for each row. A text too short for one run is unchanged. Rows with the same ``doc_id`` are
    not deduplicated against each other.

    Each text contributes a given run only once, and first occurrences are found by aggregation, so a passage that
    appears in every document does not create a skewed group that a single task has to hold.
    """
    texts = select_texts(docs)

    def hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_sentence_runs(block, config)
            for block in iter_text_blocks(batches, _BLOCK_BYTES)
        )

    with workspace(docs.sparkSession) as result:
        runs = store(texts.mapInArrow(hash_runs, _RUNS_SCHEMA))
        first_in_doc = runs.where("NOT said_before")
        shared = (
            first_in_doc.groupBy(*_HASH_COLUMNS)
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
            .where("n > 1")
        )
        cross_doc_dups = (
            match(first_in_doc, shared.drop("n"), _HASH_COLUMNS)
            .where("doc_id > first_id")
            .drop("first_id")
        )
        spans = result(
            group_spans_by_document(
                runs.where("said_before").unionByName(cross_doc_dups)
            )
        )
    return (
        remove_spans(texts, spans)
        .withColumn("text", col("kept").cast("string"))
        .drop("kept")
    )


def _extract_sentence_runs(
    block: pa.RecordBatch, config: SentenceRunConfig
) -> pa.RecordBatch:
    hashes, run_fields = [], []
    for row, text in enumerate(block["text"].cast(pa.binary()).to_pylist()):
        seen = set()
        for digest, start, end in config.runs(text):
            hashes.append(digest)
            run_fields += row, start, end, digest in seen
            seen.add(digest)
    high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
    rows, start, end, is_duplicate = np.array(run_fields, np.int32).reshape(-1, 4).T
    columns = {
        "hash_high": high,
        "hash_low": low,
        "start": start,
        "end": end,
        "said_before": is_duplicate > 0,
    }
    return pa.record_batch({name: block[name].take(rows) for name in DOC_KEY} | columns)
