import random

import pytest

from grantmill.llm.sentence_dedup import SentenceRunConfig, remove_repeated_sentences
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_ids, random_text
from tests.support import to_sorted_tuples


def brute_force_sentence_dedup(
    corpus: list[list[str]], config: SentenceRunConfig
) -> list[str]:
    """Deduplicate pre-split documents by checking every run of consecutive sentences in corpus order."""
    seen, results = set(), []
    for sentences in corpus:
        removed_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                run = tuple(
                    tuple(sentence.lower().split())
                    for sentence in sentences[start:stop]
                )
                n_words = sum(map(len, run))
                is_complete = (
                    len(run) >= config.n_sentences and n_words >= config.min_words
                )
                if is_complete or n_words >= config.long_words:
                    removed_indices.update(range(start, stop) if run in seen else ())
                    seen.add(run)
                if is_complete:
                    break
        results.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )
    return results


@pytest.mark.parametrize(
    "rule", [SentenceRunConfig(3, 1, 1000), SentenceRunConfig(2, 6, 9)]
)
def test_matches_brute_force(spark, rule):
    rng = random.Random(1)
    sentence_pool = [
        random_text(rng, n_words) + rng.choice(".!?")
        for n_words in (1, 1, 2, 3, 4, 5, 9, 12)
    ]
    corpus = [
        [
            rng.choice([str.upper, str])(rng.choice(sentence_pool))
            + rng.choice([" ", "\n", "  \n "])
            for _ in range(n % 15)
        ]
        for n in range(80)
    ]
    deduped_df = remove_repeated_sentences(
        documents(spark, with_ids(map("".join, corpus))), rule
    )
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == with_ids(
        brute_force_sentence_dedup(corpus, rule)
    )


def test_duplicate_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(2)
    passage = "".join(f"{random_text(rng, 11)}. " for _ in range(5))
    long_sentence = f"{random_text(rng, 55)}\n"
    unique_texts = [
        f"{random_text(rng, 15)}. Yes. No. Maybe. {random_text(rng, 18)}.\n"
        for _ in range(40)
    ]
    texts = [
        text + (passage if i % 2 else long_sentence) + "Ende." * i
        for i, text in enumerate(unique_texts)
    ]
    expected = (
        texts[:2] + [text + "Ende." * i for i, text in enumerate(unique_texts)][2:]
    )
    assert to_sorted_tuples(
        remove_repeated_sentences(documents(spark, with_ids(texts))), "doc_id", "text"
    ) == with_ids(expected)


def test_detects_sentence_boundary_with_trailing_quotes_or_markup(spark):
    rng, texts, expected = random.Random(4), [], []
    for ending in (".” ", "!» ", ".“ ", ".** ", '?")_ ', "… ", "। ", "؟ "):
        passage = "".join(random_text(rng, 11) + ending for _ in range(5))
        first, second, last = (random_text(rng, 6) + ending for _ in range(3))
        texts += [first + passage, second + passage + last]
        expected += [first + passage, second + last]
    assert to_sorted_tuples(
        remove_repeated_sentences(documents(spark, with_ids(texts))), "doc_id", "text"
    ) == with_ids(expected)


@pytest.mark.parametrize("filler", ["3.14", "a.b/c", ".", ".*", "*"])
def test_period_without_trailing_whitespace_is_not_a_sentence_boundary(filler):
    text = f"See.{filler * 200_000}x".encode()
    assert [run[1:] for run in SentenceRunConfig(1, 1).runs(text)] == [(0, len(text))]


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long_text = "".join(f"{random_text(rng, 10)}. " for _ in range(30_000))
    cjk_text = "一 二。三 四！五 六？"
    rows = [
        *with_ids(EDGE_CASE_TEXTS),
        (20, long_text * 2),
        (21, cjk_text),
        (21, cjk_text),
        (22, cjk_text + "七"),
        (22, "other"),
    ]
    actual = to_sorted_tuples(
        remove_repeated_sentences(documents(spark, rows), SentenceRunConfig(3, 6)),
        "doc_id",
        "text",
        "removed",
    )
    assert actual[: len(EDGE_CASE_TEXTS)] == [
        (doc_id, text or "", []) for doc_id, text in with_ids(EDGE_CASE_TEXTS)
    ]
    assert actual[len(EDGE_CASE_TEXTS) :] == [
        (20, long_text, [(len(long_text), 2 * len(long_text))]),
        *[(21, cjk_text, [])] * 2,
        (22, "other", []),
        (22, "七", [(0, len(cjk_text.encode()))]),
    ]
