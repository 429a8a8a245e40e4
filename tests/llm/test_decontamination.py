import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm.decontamination import (
    PART_BYTES,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from grantmill.llm.suffix_search import extend_matches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    random_text,
    encode_utf8,
)
from tests.support import create_df, to_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", encode_utf8(text).lower())


def common_prefix_lengths(item: str | None, text: str | None):
    """Yield the word offsets and longest common prefix length of every (item suffix, text suffix) pair."""
    item_words, words = tokenize(item), tokenize(text)
    for item_pos in range(len(item_words)):
        for pos in range(len(words)):
            mismatches = [
                left != right for left, right in zip(item_words[item_pos:], words[pos:])
            ]
            yield item_pos, pos, [*mismatches, True].index(True)


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    hit_positions = set()
    matched_items = set()
    longest = (0, None, None)
    for item_id, item in items:
        min_length = min(window, len(tokenize(item)))
        for _, pos, length in common_prefix_lengths(item, text):
            if length >= min_length:
                hit_positions.update(range(pos, pos + length))
                matched_items.add(item_key := "" if item_id is None else str(item_id))
                longest = min(longest, (-length, pos, item_key))
    n_words = len(tokenize(text))
    return (
        n_words,
        sorted(hit_positions),
        sorted(matched_items),
        -longest[0],
        *longest[1:],
        bool(hit_positions) and 20 * len(hit_positions) >= n_words,
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    lengths = 3, 3, 4, 5, 6, 9, 12, 12, 15, 15, 20
    items = with_ids(
        [*(random_text(rng, n, 5) for n in lengths), None, "?!", "AB-ab ab ab ab ab ab"]
    )
    items += [items[4], (4, "Éé ΣΟΦΟΣ"), (None, "12, 34")]
    texts = [
        f"{random_text(rng, n, 5)}; {rng.choice(items[:11])[1][rng.randrange(9) :].upper()}"
        for n in range(40)
    ]
    rows = with_ids([*texts, *EDGE_CASE_TEXTS])
    return [*rows, rows[7]], items


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 150])
def test_matches_brute_force(spark, corpus, part_bytes):
    rows, items = corpus
    result = find_contamination(
        documents(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, items),
        window=5,
        part_bytes=part_bytes,
    )
    assert to_sorted_tuples(result) == sorted(
        (doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in rows
    )


def test_finds_first_occurrence_of_longest_match_per_suffix(spark, corpus):
    rows, items = corpus[0], corpus[1][:14]
    best_matches = {}
    for item_id, item in items:
        for doc_id, text in rows:
            for item_pos, pos, length in common_prefix_lengths(item, text):
                key = str(item_id), item_pos
                best_matches[key] = min(
                    best_matches.get(key, (0,)), (-length, doc_id, pos)
                )
    expected = sorted(
        (*key, -match[0], *match[1:]) for key, match in best_matches.items() if match[0]
    )
    assert (
        to_sorted_tuples(
            find_longest_matches(
                documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
            )
        )
        == expected
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = [f"q{n}" for n in range(30)]
    texts = [
        "x " * n + " ".join(item[:length])
        for n, length in [(247, 13), (248, 13), (0, 12), (300_000, 30)]
    ]
    result = drop_contaminated(
        documents(spark, with_ids(texts)),
        create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))]),
    )
    assert to_sorted_tuples(result, "doc_id") == [(1,), (2,), (3,)]


def test_hits_accumulate_across_benchmark_parts_without_materializing_corpus(
    spark, capsys
):
    items = [(n, " ".join(f"q{n}x{pos}" for pos in range(13))) for n in range(3)]
    clean_texts = [random_text(random.Random(n), 500) for n in range(50)]
    rows = with_ids(
        [
            *clean_texts,
            f"{clean_texts[0]} {items[2][1]}",
            " ".join([clean_texts[0], *(text for _, text in items)]),
        ]
    )
    docs = documents(spark, [*rows, rows[-2], rows[-1]]).selectExpr(
        "*", "'own' AS more", "0 AS hits"
    )
    result = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, items), part_bytes=70
    )
    assert to_sorted_tuples(result) == [
        (*row, "own", 0) for row in [*rows[:-1], rows[-2]]
    ]
    result.explain()
    assert (
        result.inputFiles() == []
        and capsys.readouterr().out.partition("Initial Plan")[0].count("EvalPython")
        == 1
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("ab.", max_size=60), st.text("ab,", max_size=60), st.integers(1, 5))
def test_extend_matches_returns_full_length_and_first_occurrence(text, queries, width):
    text, queries = f"{text}{'a' * width}.", f"{'a' * width}{queries},"

    def find_match_starts(source: str, target: str) -> list[int]:
        return [
            pos
            for pos in range(len(source) - width)
            if source[pos : pos + width] in target
        ]

    def find_longest_match(pos: int) -> tuple[int, int]:
        length = max(
            n for n in range(len(queries) - pos) if queries[pos : pos + n] in text
        )
        return length, text.find(queries[pos : pos + length])

    inputs = (
        list(text.encode()),
        find_match_starts(text, queries),
        list(queries.encode()),
        find_match_starts(queries, text),
    )
    assert list(zip(*extend_matches(*map(np.array, inputs), width))) == list(
        map(find_longest_match, inputs[-1])
    )


def test_very_long_and_periodic_matches(spark):
    item = random_text(random.Random(1), 60_000)
    period = "tick tock "
    docs = documents(spark, with_ids([f"so {item}", f"a tock {period * 50_000}"]))
    result = find_contamination(
        docs,
        create_df(spark, BENCHMARK_SCHEMA, [(7, f"{item} end"), (8, period * 10_000)]),
    )
    assert to_sorted_tuples(result, "match_item", "longest_match", "match_word") == [
        ("7", 60_000, 1),
        ("8", 20_000, 2),
    ]


def test_empty_benchmark_yields_no_matches(spark):
    result = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert to_sorted_tuples(result) == [
        (1, 2, [], [], 0, None, None, False),
        (2, 0, [], [], 0, None, None, False),
    ]
