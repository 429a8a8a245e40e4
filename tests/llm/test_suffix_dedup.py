import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm.suffix_dedup import remove_repeated_bytes
from grantmill.llm.suffix_sorting import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    random_text,
    find_true_spans,
    encode_utf8,
)
from tests.support import to_sorted_tuples


def brute_force_suffix_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(doc_id, encode_utf8(text)) for doc_id, text in rows]
    window_counts = Counter(
        text[pos : pos + width]
        for _, text in texts
        for pos in range(len(text) - width + 1)
    )
    results = []
    for doc_id, text in texts:
        removed_mask = [False] * len(text)
        for pos in range(len(text) - width + 1):
            if window_counts[text[pos : pos + width]] > 1:
                removed_mask[pos : pos + width] = [True] * width
        deduped_text = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(removed_mask),
                find_true_spans(removed_mask),
                deduped_text,
            )
        )
    return sorted(results)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 2**20]), max_size=80),
    st.none() | st.integers(1, 30),
)
def test_suffixes_are_sorted_and_share_a_rank_iff_prefixes_are_equal(symbols, depth):
    suffix_array, ranks = sort_suffixes(np.array(symbols, np.int64), depth)
    prefixes = [symbols[pos:][:depth] for pos in range(len(symbols))]
    assert sorted(suffix_array) == list(range(len(symbols)))
    assert [prefixes[pos] for pos in suffix_array] == sorted(prefixes)
    assert list(ranks) == [sorted(prefixes).index(prefix) for prefix in prefixes]


@pytest.mark.parametrize("width, bucket_pieces", [(14, 256), (40, 2)])
def test_matches_brute_force(spark, small_batches, width, bucket_pieces):
    rng = random.Random(width)

    def random_string(length_limit: int) -> str:
        return "".join(rng.choices("abé", k=rng.randrange(length_limit)))

    shared_passages = [random_string(90) for _ in range(4)]
    texts = [
        random_string(60)
        + rng.choice(shared_passages)[rng.randrange(5) :]
        + random_string(60)
        for _ in range(150)
    ]
    rows = with_ids(
        [*texts, *EDGE_CASE_TEXTS, "z" * (width + 1), "y" * width, "xyz" * 20]
    )
    rows += [rows[0], (1, random_string(200))]
    deduped_df = remove_repeated_bytes(
        documents(spark, rows), width, bucket_pieces=bucket_pieces
    )
    assert to_sorted_tuples(deduped_df) == brute_force_suffix_dedup(rows, width)


def test_length_threshold_is_exact_in_long_text_and_matches_do_not_span_documents(
    spark,
):
    rng = random.Random(5)
    long_text = random_text(rng, 40_000)
    short_text = random_text(rng, 100)
    texts = [
        long_text,
        f"<{long_text[32_700:32_900]}>",
        f"<{long_text[-199:]}>",
        short_text,
        short_text[:150],
        short_text[150:300],
    ]
    actual = to_sorted_tuples(
        remove_repeated_bytes(documents(spark, with_ids(texts), 1)), "doc_id", "removed"
    )
    assert actual == with_ids([[(32_700, 32_900)], [(1, 201)], [], [], [], []])
