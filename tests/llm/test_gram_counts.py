import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from grantmill.llm.corpus import select_texts
from grantmill.llm.gram_counts import ENTRIES_PER_CELL, N_BANDS, BlockedCorpus, in_band
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    random_text,
    encode_utf8,
)
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("entries_per_cell", [ENTRIES_PER_CELL, 100, 10])
def test_blocks_receive_global_counts_with_bounded_fan_out(spark, entries_per_cell):
    def count_words(block, band):
        return np.unique(block.words[in_band(block.words, band)], return_counts=True)

    def get_totals_in_text_order(block, totals):
        word_totals = totals[0][np.unique(block.words, return_inverse=True)[1]]
        totals_per_doc = np.split(word_totals, np.cumsum(block.lengths)[:-1])
        return pa.table(
            {
                "doc_id": block.documents["doc_id"],
                "totals": pa.array(totals_per_doc, pa.list_(pa.int64())),
            }
        )

    rng = random.Random(1)
    rows = with_ids(
        [
            *(f"the {random_text(rng, 30, 900)} The" for _ in range(100)),
            *EDGE_CASE_TEXTS,
        ]
    )
    words_by_doc = {doc_id: encode_utf8(text).lower().split() for doc_id, text in rows}
    expected = Counter(word for words in words_by_doc.values() for word in words)

    corpus = BlockedCorpus.of(
        select_texts(documents(spark, rows)),
        block_bytes=1,
        entries_per_cell=entries_per_cell,
    )
    counts = corpus.count(count_words)
    result = corpus.map(
        get_totals_in_text_order, [counts], "doc_id long, totals array<long>"
    )
    assert to_sorted_tuples(result) == [
        (doc_id, [expected[word] for word in words])
        for doc_id, words in words_by_doc.items()
    ]
    assert to_sorted_tuples(counts.groupBy().sum("n_counted", "n_distinct")) == [
        (expected.total(), len(expected))
    ]
    grid_side = corpus.grid.side
    n_cells = max(
        spark.sparkContext.defaultParallelism,
        (expected.total() + len(rows)) / entries_per_cell,
    )
    assert (grid_side - 1) ** 2 < n_cells <= grid_side**2
    assert (
        counts.groupBy("shard")
        .count()
        .where(f"count > {3 * len(rows) / grid_side}")
        .isEmpty()
    )
    assert (
        counts.groupBy("asker")
        .count()
        .where(f"count > {N_BANDS * grid_side}")
        .isEmpty()
    )
