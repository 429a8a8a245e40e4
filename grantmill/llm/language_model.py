"""Text scoring with an n-gram language model trained on the corpus and evaluated as a weighted backoff automaton.

A text is tokenized into its words, with A to Z lowercased, followed by an end token that also serves as the
start token in a history. With training counts ``c``, ``N`` training tokens and vocabulary size ``V``::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + m(h) * P(w | h without its first token)) / (c(h) + m(h))
    m(h)     = prior + reserve * c(h) ** growth

This is Witten-Bell smoothing with the number of distinct tokens after a history estimated by Heaps' law, so more
frequent histories get more weight. Each history is a state. An observed n-gram is an arc with weight
``P(w | h)``, and a failure arc with weight ``m(h) / (c(h) + m(h))`` backs off to the shorter history
(Allauzen, Mohri and Roark, 2003).

The model is not pruned, so the automaton is as large as the corpus and is never built on a single node. Each block
of texts fetches the counts for its reachable states and arcs, and traverses only that subgraph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from grantmill.llm.arrays import chain_hashes, lengths_to_offsets, concat_ranges
from grantmill.llm.corpus import select_texts, workspace
from grantmill.llm.gram_counts import (
    BLOCK_BYTES,
    HashedTextBlock,
    BlockedCorpus,
    in_band,
)

_END_TOKEN_HASH = np.uint64(
    xxh3_64_intdigest(b"")
)  # Safe as a sentinel because words are never empty.
_LANE_TOKENS = 128
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Parameters of a history's backoff pseudo-count: ``prior + reserve * occurrences ** growth``."""

    prior: float = 1.0
    reserve: float = 2.0
    growth: float = 0.9

    def __post_init__(self) -> None:
        if self.prior <= 0 or self.reserve < 0 or not 0 < self.growth <= 1:
            raise ValueError(
                "prior must be positive, reserve not negative, and growth above 0 and at most 1"
            )


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (``N``), and the text's log10 probability under the unigram model (``base_score``) and full model (``score``).

    An empty text consists of just the end token. Duplicate rows are each counted and scored. If there are no
    training rows, all scores are 0. Words and n-grams are identified by 64-bit hashes.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = select_texts(
        docs, held_out=lit(False) if held_out is None else held_out.eqNullSafe(True)
    )
    with workspace(docs.sparkSession) as store_result:
        corpus = BlockedCorpus.of(texts.drop("text_hash"), block_bytes)
        counts = [
            corpus.count(partial(_count_training_ngrams, n=n))
            for n in range(1, order + 1)
        ]
        n_tokens, n_distinct = (
            counts[0].agg(F.sum("n_counted"), F.sum("n_distinct")).first()
        )
        score_fn = partial(
            _score_block,
            n_tokens=n_tokens or 0,
            n_distinct=n_distinct or 0,
            smoothing=smoothing,
        )
        return store_result(corpus.map(score_fn, counts, _SCORES_SCHEMA))


class BackoffAutomaton:
    """The part of the backoff automaton reachable from one block's tokens. State 0 is the empty history.

    ``ngram_ids[n - 1]`` holds the ID of the n-gram ending at each token, or -1 if there is none, and
    ``counts[n - 1]`` holds the training counts of those n-grams. The unigram IDs are the input symbols.
    """

    def __init__(
        self,
        ngram_ids: list[np.ndarray],
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self.order = len(ngram_ids)
        self.n_symbols = len(unigram_probs)
        symbols = ngram_ids[0]
        end_symbol = symbols[-1]
        state_offsets = 1 + lengths_to_offsets(
            [len(ngram_counts) for ngram_counts in counts]
        )

        # The empty history has an arc for every symbol, even out-of-vocabulary ones, so backoff always terminates.
        arcs = [
            (
                np.arange(self.n_symbols),
                state_offsets[0] + np.arange(self.n_symbols),
                unigram_probs,
            )
        ]
        failure_arcs = [([0], [1.0])]
        probability, backoff_state = unigram_probs, np.zeros(self.n_symbols, np.int64)
        for n in range(1, self.order):
            backoff_mass = (
                smoothing.prior + smoothing.reserve * counts[n - 1] ** smoothing.growth
            )
            total = counts[n - 1] + backoff_mass
            failure_arcs.append((backoff_state, backoff_mass / total))

            end_pos = np.zeros(len(counts[n]), np.int64)
            end_pos[ngram_ids[n][ngram_ids[n] >= 0]] = np.flatnonzero(ngram_ids[n] >= 0)
            history = ngram_ids[n - 1][end_pos - 1]
            suffix = ngram_ids[n - 1][end_pos]
            symbol = symbols[end_pos]
            probability = (
                counts[n] + backoff_mass[history] * probability[suffix]
            ) / total[history]
            backoff_state = state_offsets[n - 1] + suffix
            target = (
                backoff_state
                if n + 1 == self.order
                else state_offsets[n] + np.arange(len(end_pos))
            )
            target = np.where(
                symbol == end_symbol, state_offsets[0] + end_symbol, target
            )
            arc_key = (state_offsets[n - 1] + history) * self.n_symbols + symbol
            arcs.append(
                tuple(
                    values[counts[n] > 0] for values in (arc_key, target, probability)
                )
            )

        arc_keys, targets, probabilities = map(np.concatenate, zip(*arcs))
        self.arcs = pd.Index(arc_keys)
        self.arc_weight = np.log10(probabilities)
        self.arc_target = targets if self.order > 1 else np.zeros_like(targets)
        self.failure_target, backoffs = map(np.concatenate, zip(*failure_arcs))
        self.failure_weight = np.log10(backoffs)

    def traverse(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The tokens are split into fixed-length lanes for vectorized traversal. The state depends only on the last
        ``order - 1`` tokens, so each lane warms up on those; the first lane wraps around to the block's last
        end token.
        """
        starts = np.arange(0, len(symbols), _LANE_TOKENS)
        states = np.zeros(len(starts), np.int64)
        weights = []
        for step in range(1 - self.order, _LANE_TOKENS):
            states, weight = self._advance(
                states, symbols[(starts + step) % len(symbols)]
            )
            weights.append(weight)
        return np.stack(weights[self.order - 1 :], axis=1).ravel()[: len(symbols)]

    def _advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        arcs = np.full(len(states), -1)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs[pending] = self.arcs.get_indexer(
                states[pending] * self.n_symbols + symbols[pending]
            )
            pending = pending[arcs[pending] < 0]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return self.arc_target[arcs], weights + self.arc_weight[arcs]


def _iter_ngram_hashes(
    block: HashedTextBlock,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield the n-gram hashes in text order and a mask of the tokens that end an n-gram."""
    tokens = np.insert(block.words, np.cumsum(block.lengths), _END_TOKEN_HASH)
    positions = concat_ranges(0, block.lengths + 1)
    hashes = tokens
    for n in count(1):
        has_ngram = positions >= n - 2
        yield hashes[has_ngram], has_ngram
        hashes = chain_hashes(np.roll(hashes, 1), tokens)


def _count_training_ngrams(
    block: HashedTextBlock, band: int, n: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, has_ngram = next(islice(_iter_ngram_hashes(block), n - 1, None))
    held_out = np.repeat(
        block.documents["held_out"].to_numpy(zero_copy_only=False), block.lengths + 1
    )[has_ngram]
    band_mask = in_band(hashes, band)
    distinct_hashes, counts = np.unique(hashes.compress(band_mask), return_counts=True)
    held_out_hashes, held_out_counts = np.unique(
        hashes.compress(band_mask & held_out), return_counts=True
    )
    counts[np.searchsorted(distinct_hashes, held_out_hashes)] -= held_out_counts
    return distinct_hashes, counts


def _score_block(
    block: HashedTextBlock,
    counts: list[np.ndarray],
    n_tokens: int,
    n_distinct: int,
    smoothing: Smoothing,
) -> pa.Table:
    ngram_ids = []
    for hashes, has_ngram in islice(_iter_ngram_hashes(block), len(counts)):
        ngram_ids.append(np.full(len(has_ngram), -1, np.int32))
        ngram_ids[-1][has_ngram] = np.unique(hashes, return_inverse=True)[1]
    symbols = ngram_ids[0]
    unigram_probs = (counts[0] + 1) / (n_tokens + n_distinct + 1)
    sum_per_text = partial(
        np.add.reduceat, indices=lengths_to_offsets(block.lengths + 1)[:-1]
    )
    return pa.table(
        {
            "doc_id": block.documents["doc_id"],
            "held_out": block.documents["held_out"],
            "n_tokens": block.lengths + 1,
            "n_known": sum_per_text(np.sign(counts[0])[symbols]),
            "train_tokens": np.full(len(block.lengths), n_tokens),
            "base_score": sum_per_text(np.log10(unigram_probs)[symbols]),
            "score": sum_per_text(
                BackoffAutomaton(ngram_ids, counts, unigram_probs, smoothing).traverse(
                    symbols
                )
            ),
        }
    )
