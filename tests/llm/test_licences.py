"""Tests for licence scanning. The notices are public text; the surrounding documents are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from grantmill.llm.corpus import read_table
from grantmill.llm.licence_notices import BASE_NOTICES, LICENCE_NOTICES, NoticeTemplate
from grantmill.llm.licences import Template, scan_licences
from grantmill.llm.queries import document_licences
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_ids, encode_utf8
from tests.support import to_sorted_tuples

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", encode_utf8(text).lower().decode())


def expected_base_row(doc_id: int, text: str | None) -> tuple:
    words = tokenize(text)
    matches = [
        (pos, label)
        for phrase, label in BASE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def brute_force_notice_matches(
    texts: list,
    notices: list[NoticeTemplate],
    n_rare: int,
    slack: int,
    min_score: float,
) -> list[list[tuple]]:
    """Return the matches in each text by checking every notice at every word position."""
    corpus = [tokenize(text) for text in texts]
    templates = [Template.of(notice) for notice in notices]
    idf = {
        word: 1
        + round(
            1000
            * math.log(
                len(corpus) / (sum(word in words for words in corpus) or len(corpus))
            )
        )
        for template in templates
        for word in template.words.values()
    }

    def has_phrase_near(
        words: list[str], phrase: list[str], expected_pos: int, slack: int
    ) -> bool:
        return any(
            words[pos : pos + len(phrase)] == phrase
            for pos in range(max(expected_pos - slack, 0), expected_pos + slack + 1)
        )

    def match_notice(words: list[str], pos: int, notice_index: int) -> tuple | None:
        template = templates[notice_index]
        rare_words = {
            offset: template.words[offset]
            for offset in template.rare_offsets(idf, n_rare)
        }
        matched_idf = sum(
            idf[word]
            for offset, word in rare_words.items()
            if has_phrase_near(words, [word], pos + offset, slack)
        )
        score = matched_idf / sum(idf[word] for word in rare_words.values())
        phrase_checks = (
            has_phrase_near(words, phrase, pos + offset, slack if offset else 0)
            for offset, phrase in template.phrases.items()
        )
        return (
            (pos, notice_index, template.label, score)
            if score >= min_score and all(phrase_checks)
            else None
        )

    candidates = (
        [
            match_notice(words, pos, i)
            for pos in range(len(words))
            for i in range(len(notices))
        ]
        for words in corpus
    )
    return [
        [match for match in doc_candidates if match] for doc_candidates in candidates
    ]


@pytest.mark.parametrize("n_rare, slack, stretch", [(4, 2, 5), (1, 0, 2048), (9, 1, 1)])
def test_scan_matches_brute_force(spark, n_rare, slack, stretch):
    rng = random.Random(slack)
    texts = [
        " ".join(rng.choices("abcdeF", [9, 7, 4, 2, 1, 1], k=rng.randrange(40)))
        for _ in range(80)
    ] + EDGE_CASE_TEXTS
    notices = [
        NoticeTemplate("x", "[a a]"),
        NoticeTemplate("y", "e d [a b] c [a] f"),
        NoticeTemplate("x", "[B] c, c d"),
        NoticeTemplate("z", "[Éé]"),
    ]
    scanned_df = scan_licences(
        documents(spark, with_ids(texts)),
        notices,
        n_rare=n_rare,
        slack=slack,
        stretch=stretch,
    )
    expected = brute_force_notice_matches(texts, notices, n_rare, slack, 0.5)
    assert {
        notice_index
        for doc_matches in expected
        for _, notice_index, _, _ in doc_matches
    } == {0, 1, 2, 3}
    assert to_sorted_tuples(scanned_df, "doc_id", "matches") == with_ids(expected)


def test_finds_all_base_phrases_in_edge_case_and_long_texts(spark, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY",
        "cc",
        "by cc",
        "ccby",
        "écc by",
        "ALL RİGHTS RESERVED",
        "all\n\trights...Reserved_",
    ]
    texts += [
        "cc by " * 20_000,
        "x " * 2047 + "General Public License" + " y" * 100_000 + " cc by",
    ]
    sample_rows = to_sorted_tuples(
        read_table(spark, str(data_dir / "sf0.001"), "documents"), "doc_id", "text"
    )
    rows = [*sample_rows, *enumerate(texts, 10**6), (-1, "cc by"), (-1, "cc by")]
    documents(spark, [*rows, (None, "cc by")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = to_sorted_tuples(document_licences(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == sorted(
        expected_base_row(*row) for row in rows
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and bool(
            labels
        ) == (0 < score <= 1)


def test_every_standard_notice_is_detected_with_its_label(spark):
    notices = [*BASE_NOTICES, *LICENCE_NOTICES]
    scanned_df = scan_licences(
        documents(spark, with_ids(f"So: {notice.wording}. Bye" for notice in notices))
    )
    for notice, (_, labels, score) in zip(
        notices, to_sorted_tuples(scanned_df, "doc_id", "labels", "score"), strict=True
    ):
        assert notice.label in labels and score == 1


def test_edited_notice_matches_unless_mandatory_phrase_is_missing(spark):
    edited_notice = (
        "# Permission is granted, free of charge, to any person or firm obtaining a copy of this font and\n"
        "# associated documentation files (the 'Font'), to deal in the Font without restriction"
    )
    texts = [
        edited_notice,
        edited_notice.replace("free of charge", "for a fee"),
        " ".join(reversed(edited_notice.split())),
    ]
    (_, labels, score), *other_rows = to_sorted_tuples(
        scan_licences(documents(spark, with_ids(texts))), "doc_id", "labels", "score"
    )
    assert labels == ["mit"] and 0.5 <= score < 1
    assert other_rows[:2] == [(1, [], 0), (2, [], 0)]


def test_scan_handles_column_collisions_and_invalid_utf8_without_shuffle_or_python_udf(
    spark, capsys
):
    colliding_columns = dict.fromkeys(
        ["words", "word", "matches", "labels", "score", "count"], lit("x")
    )
    docs_df = (
        spark.range(1)
        .selectExpr("id AS doc_id", "string(X'FF206363206279') AS text")
        .withColumns(colliding_columns)
    )
    scanned_df = scan_licences(docs_df)
    assert to_sorted_tuples(scanned_df, "n_words", "labels") == [(3, ["cc-by"])]
    scanned_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_rejects_notice_without_mandatory_phrase(spark):
    with pytest.raises(ValueError, match="mandatory"):
        scan_licences(
            documents(spark, []), [NoticeTemplate("vague", "some [...] words")]
        )
