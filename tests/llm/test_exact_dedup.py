import hashlib
import random
from collections import defaultdict

from grantmill.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    random_text,
    encode_utf8,
)
from tests.support import to_sorted_tuples


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join(encode_utf8(text).split())].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(members)[1],
            len(members),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (_, doc_id) in enumerate(sorted(members))
    )


def test_matches_brute_force_when_groups_span_range_partitions(
    spark, many_partitions, small_batches
):
    rng = random.Random(1)
    prefix = random_text(rng, 30)
    long_text = random_text(rng, 200_000)
    suffixes = [
        rng.choice(["hot", "hot", "warm", random_text(rng, 1, 60)]) for _ in range(600)
    ]
    texts = [prefix + " " * rng.randrange(3) + suffix for suffix in suffixes]
    rows = with_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            long_text,
            long_text + "\n",
            long_text + "!",
            "a\x0bb",
            "ab",
            "a\u00a0b",
        ]
    )
    rows += [rows[-1], rows[3], (5, "another text under a used id")]
    result = to_sorted_tuples(
        group_exact_duplicates(documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )
    assert result == brute_force_exact_dedup(rows)


def test_keeps_longest_text_and_deduplicates_identical_rows(spark):
    rows = [
        (1, "é b"),
        (2, "é  b"),
        (3, " é b"),
        (4, "c"),
        (4, "c"),
        (5, None),
        (6, ""),
    ]
    assert to_sorted_tuples(drop_exact_duplicates(documents(spark, rows))) == [
        (2, "é  b"),
        (4, "c"),
        (5, None),
    ]
