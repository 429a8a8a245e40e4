import random
from itertools import combinations

import pytest

from grantmill.llm import jaccard_join
from grantmill.llm.jaccard_join import (
    PAGE_TOKENS,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    random_text,
    encode_utf8,
)
from tests.support import to_sorted_tuples


def shingles(text: str | None, width: int) -> frozenset:
    words = encode_utf8(text).lower().split()
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, 1))
        if words
    )


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def find_connected_components(
    shingle_sets: dict[int, frozenset], percent: int
) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right], percent):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return component_ids


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by mutating earlier ones, so that similarities straddle any threshold and matches form chains."""
    rng = random.Random(seed)
    texts = [
        random_text(rng, n_words, 40).split() for n_words in (3, 8, 20, 40, 40, 90)
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(4)] = (
                random_text(rng, rng.randrange(4), 40).upper().split()
            )
        texts.append(words)
    rng.shuffle(texts)
    rows = with_ids([*map(" ".join, texts), *EDGE_CASE_TEXTS, "X", "ab ab ab ab ab"])
    return [*rows, rows[0]]


@pytest.mark.parametrize(
    "width, percent, page_tokens", [(5, 75, PAGE_TOKENS), (2, 85, 300)]
)
def test_components_match_brute_force(spark, width, percent, page_tokens):
    rows = generate_near_duplicates(width)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids = find_connected_components(shingle_sets, percent)
    result = group_near_duplicates(
        documents(spark, rows),
        shingle_words=width,
        min_percent=percent,
        block_bytes=4000,
        page_tokens=page_tokens,
    )
    expected = sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    )
    assert to_sorted_tuples(result, "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize(
    "width, percent, page_tokens", [(5, 75, PAGE_TOKENS), (1, 50, 1000)]
)
def test_finds_all_similar_pairs(spark, width, percent, page_tokens):
    rows = generate_near_duplicates(percent)
    min_id_by_set = {
        shingles(text, width): doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    expected = [
        (
            *sorted((min_id_by_set[left], min_id_by_set[right])),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(min_id_by_set, 2)
        if meets_jaccard_threshold(left, right, percent)
    ]
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    expected += [
        (min_id_by_set[tokens], doc_id, len(tokens), len(tokens))
        for doc_id, tokens in shingle_sets.items()
        if tokens and min_id_by_set[tokens] < doc_id
    ]
    assert any(
        100 * n_shared == percent * n_union for _, _, n_shared, n_union in expected
    )
    result = find_similar_pairs(
        documents(spark, rows),
        shingle_words=width,
        min_percent=percent,
        page_tokens=page_tokens,
    )
    assert to_sorted_tuples(result) == sorted(expected)


def test_templated_pages_probe_few_candidate_groups(spark, monkeypatch):
    def spy_reached_groups(members, percent, original_fn=jaccard_join._reached_groups):
        candidates = original_fn(members, percent)
        candidate_counts.append(candidates.count())
        return candidates

    rng, candidate_counts = random.Random(4), []
    monkeypatch.setattr(jaccard_join, "_reached_groups", spy_reached_groups)
    pages = (
        [
            f"w{pos}" if pos % 10 else f"slot{pos}-{rng.randrange(3)}"
            for pos in range(200)
        ]
        for _ in range(600)
    )
    rows = with_ids(map(" ".join, pages))
    expected = find_connected_components(
        {doc_id: shingles(text, 5) for doc_id, text in rows}, 75
    )
    assert 300 < len(set(expected.values())) < 600
    assert (
        dict(
            to_sorted_tuples(
                group_near_duplicates(documents(spark, rows)), "doc_id", "component_id"
            )
        )
        == expected
    )
    assert candidate_counts[0] < 10 * len(rows)


def test_large_cluster_and_shared_boilerplate_avoid_pairwise_comparison(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 60)
    boilerplate = random_text(rng, 30)
    long_text = random_text(rng, 100_000)
    near_duplicates = [f"{base_text} v{n} v{n // 2}" for n in range(10_000)]
    distinct_texts = [
        f"{boilerplate} {random_text(rng, 1)} own{n} {random_text(rng, 4)}"
        for n in range(10_000)
    ]
    result = group_near_duplicates(
        documents(
            spark,
            with_ids(
                [*near_duplicates, *distinct_texts, long_text, long_text[50_000:]]
            ),
        )
    )
    expected = [0] * 10_000 + list(range(10_000, 20_001)) + [20_000]
    assert to_sorted_tuples(result, "doc_id", "component_id") == with_ids(expected)
