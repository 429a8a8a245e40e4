import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from grantmill.llm.language_model import Smoothing, score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_ids,
    random_text,
    encode_utf8,
)
from tests.support import to_sorted_tuples

END_TOKEN = b""


class ReferenceNgramModel:
    """Reference model that evaluates the smoothing formulas recursively over a table of all n-gram counts."""

    def __init__(self, texts: list, order: int, smoothing: Smoothing):
        self.order, self.smoothing = order, smoothing
        self.counts, self.histories = Counter(), Counter()
        for ngram in (
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        ):
            self.counts[ngram] += 1
            self.histories[ngram[:-1]] += 1
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *encode_utf8(text).lower().split(), END_TOKEN)
        return [
            tokens[max(0, i + 1 - self.order) : i + 1] for i in range(1, len(tokens))
        ]

    def probability(self, ngram: tuple) -> float:
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (history_count + len(self.vocabulary) + 1)
        backoff_mass = (
            self.smoothing.prior
            + self.smoothing.reserve * history_count**self.smoothing.growth
        )
        return (self.counts[ngram] + backoff_mass * self.probability(ngram[1:])) / (
            history_count + backoff_mass
        )

    def describe(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.histories[()],
            base_score,
            score,
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    texts = [
        random_text(rng, rng.randrange(60), rng.choice([3, 12, 400])).title()
        for _ in range(120)
    ]
    rows = with_ids([*texts, *EDGE_CASE_TEXTS, random_text(rng, 20_000, 30)])
    rows += rows[:3]
    smoothing = Smoothing(prior=2.0, reserve=0.25)
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id % 4], order, smoothing
    )
    held_out = col("doc_id") % 4 == 0
    scores_df = score_texts(
        documents(spark, rows),
        held_out,
        order=order,
        smoothing=smoothing,
        block_bytes=3000,
    )
    expected = sorted(
        (doc_id, doc_id % 4 == 0, *model.describe(text)) for doc_id, text in rows
    )
    assert to_sorted_tuples(scores_df) == [pytest.approx(row) for row in expected]


def test_reference_probabilities_sum_to_one_for_every_history():
    model = ReferenceNgramModel(["a b a c", "b b", ""], 3, Smoothing())
    for history in [
        (),
        (END_TOKEN,),
        (b"a",),
        (END_TOKEN, b"a"),
        (b"b", b"b"),
        (b"new", b"a"),
        (b"a", b"new"),
    ]:
        assert sum(
            model.probability((*history, token))
            for token in [*model.vocabulary, b"new"]
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_in_order_than_shuffled(spark):
    words = "the quick brown fox jumps over a lazy dog".split()
    rows = with_ids(
        [" ".join(words), " ".join(sorted(words)), *[" ".join(words)] * 300]
    )
    (_, base_score, ordered_score), (_, shuffled_base_score, shuffled_score) = (
        to_sorted_tuples(
            score_texts(documents(spark, rows), col("doc_id") < 2).where("held_out"),
            "doc_id",
            "base_score",
            "score",
        )
    )
    assert (
        ordered_score > base_score == pytest.approx(shuffled_base_score)
        and base_score > shuffled_score
    )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_texts(documents(spark, [(1, "a b"), (2, None)]), lit(True))
    assert to_sorted_tuples(scores_df) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]


def test_history_weight_increases_with_history_count():
    def compute_history_weight(history_count: int) -> float:
        model = ReferenceNgramModel(["a b"] * history_count, 2, Smoothing())
        return 1 - model.probability((b"a", b"new")) / model.probability((b"new",))

    assert (
        0.2
        < compute_history_weight(1)
        < compute_history_weight(100)
        < 0.5
        < compute_history_weight(10_000)
    )
