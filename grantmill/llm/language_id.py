"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed from left to right into *phrases*, each the longest string that also occurs in a sample
of the language. The phrase count, weighted by the cost of encoding a position in that sample, estimates the cross
entropy, and the language with the lowest estimate is predicted. A suffix automaton of each sample matches phrases
in one step per byte.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    least,
    lit,
    make_valid_utf8,
    regexp_instr,
    struct,
    substring,
    xxhash64,
)

from grantmill.llm.arrays import (
    get_bytes_and_offsets,
    map_blocks,
    segment_ids,
    run_start_mask,
)
from grantmill.llm.corpus import select_texts
from grantmill.operators.joins import match
from grantmill.operators.ordering import top_n_per_group

UNDETERMINED = "und"

_BLOCK_BYTES = 4 << 20
_LANE_BYTES = 512
_WARMUP_BYTES = 64
_MIN_SAMPLE_BYTES = 1024
_PADDING = 0xFF  # Never occurs in valid UTF-8.
_LETTERS_OR_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, fit: double>"


class Lanes(NamedTuple):
    """Texts split into padded, fixed-length matrix columns, so vectorized parsing takes a fixed number of steps."""

    letters: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, letters: np.ndarray, lengths: np.ndarray) -> "Lanes":
        n_lanes = -(-lengths // _LANE_BYTES)
        run_lengths = np.column_stack((lengths, -lengths % _LANE_BYTES)).ravel()
        padded = np.full(n_lanes.sum() * _LANE_BYTES, _PADDING, np.uint8)
        padded[np.repeat(np.tile([True, False], len(lengths)), run_lengths)] = letters
        return cls(
            np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T),
            segment_ids(n_lanes),
        )


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts exactly the substrings of a sample, stored as (state, byte, next state) rows."""

    sample_bytes: int
    arcs: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al., 1985). It has under two states and three arcs per byte."""
        arcs: list[dict[int, int]] = [{}]
        suffix_link, depth, last = [-1], [0], 0
        for byte in sample:
            state, last = last, len(arcs)
            arcs.append({})
            suffix_link.append(0)
            depth.append(depth[state] + 1)
            while state >= 0 and byte not in arcs[state]:
                arcs[state][byte], state = last, suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = next_state = arcs[state][byte]
            if depth[next_state] > depth[state] + 1:
                clone = len(arcs)
                arcs.append(dict(arcs[next_state]))
                suffix_link.append(suffix_link[next_state])
                depth.append(depth[state] + 1)
                suffix_link[next_state] = suffix_link[last] = clone
                while state >= 0 and arcs[state][byte] == next_state:
                    arcs[state][byte], state = clone, suffix_link[state]
        rows = [
            (state, byte, target)
            for state, outgoing in enumerate(arcs)
            for byte, target in outgoing.items()
        ]
        return cls(len(sample), np.array(rows, np.int32).reshape(-1, 3))

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in each text. A byte missing from the sample counts as its own phrase.

        All lanes are parsed speculatively in one vectorized pass. Parses from different offsets converge quickly,
        so each lane's start state is predicted from the last bytes of the previous lane. If the prediction is
        wrong, as can happen in periodic text, the lane is reparsed from the previous lane's actual end state.
        The count therefore equals that of a sequential pass over the whole text.
        """
        parser = _Parser.of(self)
        is_continuation = ~run_start_mask(lanes.text)
        warmup_states, _ = parser.read_lanes(
            np.full(len(is_continuation), parser.start), lanes.letters[-_WARMUP_BYTES:]
        )
        start_states = np.where(
            is_continuation, np.roll(warmup_states, 1), parser.start
        )
        end_states, n_phrases = parser.read_lanes(start_states, lanes.letters)
        for lane in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                lane < len(is_continuation)
                and is_continuation[lane]
                and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                end_states[lane], n_phrases[lane] = parser.read(
                    int(start_states[lane]), lanes.letters[:, lane]
                )
                lane += 1
        return np.bincount(lanes.text, n_phrases)


class _Parser(NamedTuple):
    """A suffix automaton compiled to a dense transition table that starts a new phrase whenever a match ends.

    A state is the offset of its row in ``table``, and ``column`` maps each byte to its index within a row. Each
    entry is twice the next state, plus one if the transition starts a phrase.
    """

    table: np.ndarray
    column: np.ndarray
    start: np.int32

    @classmethod
    def of(cls, automaton: SuffixAutomaton) -> "_Parser":
        source, byte, target = automaton.arcs.T
        alphabet = byte[source == 0]
        column = np.full(256, len(alphabet), np.int32)
        column[alphabet], column[_PADDING] = np.arange(len(alphabet)), len(alphabet) + 1
        width = len(alphabet) + 2
        no_match_state = int(target.max()) + 1

        restart_row = np.full(width, 2 * no_match_state * width + 1, np.int32)
        restart_row[column[alphabet]], restart_row[-1] = (
            2 * target[source == 0] * width + 1,
            2 * no_match_state * width,
        )
        table = np.tile(restart_row, no_match_state + 1)
        table[source * width + column[byte]] = 2 * target * width
        return cls(table, column, np.int32(no_match_state * width))

    def read_lanes(
        self, states: np.ndarray, letters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized ``read`` over all columns of a byte matrix."""
        n_phrases = np.zeros(len(states), np.int32)
        for row in letters:
            entries = self.table.take(states + self.column.take(row))
            states = entries >> 1
            n_phrases += entries & 1
        return states, n_phrases

    def read(self, state: int, letters: np.ndarray) -> tuple[int, int]:
        """Parse ``letters`` from ``state`` and return the end state and the number of phrases started."""
        table, n_phrases = memoryview(self.table), 0
        for column in self.column[letters].tolist():
            entry = table[state + column]
            state = entry >> 1
            n_phrases += entry & 1
        return state, n_phrases


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def verdict(self, text: Column) -> Column:
        """Return a struct of the three prediction columns described in ``identify_languages``, for non-null text."""
        return map_blocks(
            make_valid_utf8(text), self._judge, _PREDICTION_TYPE, _BLOCK_BYTES
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        languages = np.array([*self.automata, UNDETERMINED])
        lang_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        fit = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.automata and has_letter.any():
            letters, lengths = _normalize_letters(texts.filter(has_letter))
            lanes = Lanes.of(letters, lengths)
            n_phrases = np.array(
                [automaton.count_phrases(lanes) for automaton in self.automata.values()]
            )
            # Encoding a phrase takes an offset into the sample plus one byte for its length.
            bits = n_phrases * np.array(
                [
                    [np.log2(automaton.sample_bytes) + 8]
                    for automaton in self.automata.values()
                ]
            )
            lang_idx[has_letter] = best = bits.argmin(axis=0)
            score[has_letter] = 1 / np.exp2((bits.min(axis=0) - bits) / lengths).sum(
                axis=0
            )
            fit[has_letter] = 1 - (n_phrases[best, np.arange(len(best))] - 1) / lengths
        return pa.StructArray.from_arrays(
            [languages[lang_idx], score, fit], ["lang_pred", "score", "fit"]
        )


def train_language_model(
    labelled: DataFrame,
    *,
    sample_docs: int = 200,
    sample_bytes: int = 64 << 10,
    total_bytes: int = 4 << 20,
) -> LanguageModel:
    """Build the automata from a bounded sample of the rows with a non-null ``lang`` and a letter in ``text``.

    For each language, up to ``sample_docs`` documents are sampled by hash. Each contributes an equal share of at
    most ``sample_bytes`` in total, taken from the start of its text. With many languages, the samples shrink so
    that their combined size stays within ``total_bytes``. The model is shipped to every task and takes at most
    36 bytes per sample byte.
    """
    texts = select_texts(labelled, lang=col("lang").cast("string")).where(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    max_languages = max(1, total_bytes // _MIN_SAMPLE_BYTES)
    doc_counts = (
        texts.groupBy("lang")
        .agg(count("*").alias("n_docs"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a greater total_bytes"
        )
    bytes_per_lang = min(sample_bytes, total_bytes // max(len(doc_counts), 1))

    def build_automaton(sample: pa.Table) -> pa.Table:
        letters, _ = _normalize_letters(sample.sort_by("place")["text"].unique())
        size, arcs = SuffixAutomaton.of(letters[:bytes_per_lang].tobytes())
        return pa.table(
            {"lang": sample["lang"][:1], "size": [size], "arcs": [arcs.tobytes()]}
        )

    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    excerpt_length = ceil(lit(bytes_per_lang) / least("n_docs", lit(sample_docs))).cast(
        "int"
    )
    with_counts = match(
        texts, broadcast(labelled.sparkSession.createDataFrame(doc_counts)), ["lang"]
    )
    excerpt = make_valid_utf8(
        substring("text", regexp_instr("text", lit(r"\p{L}")), excerpt_length)
    ).alias("text")
    excerpts = with_counts.where(sample_key * col("n_docs") <= 2 * sample_docs).select(
        "lang", sample_key.alias("lot"), excerpt
    )
    samples = top_n_per_group(excerpts, ["lang"], ["lot", "text"], sample_docs).groupBy(
        "lang"
    )
    automaton_rows = sorted(
        samples.applyInArrow(
            build_automaton, "lang string, size long, arcs binary"
        ).collect()
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton(size, np.frombuffer(arcs, np.int32).reshape(-1, 3))
            for lang, size, arcs in automaton_rows
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Parse each full text against every language. Returns one row per input row, including duplicates.

    ``lang_pred`` is the language with the lowest cross entropy, with ties broken by name. ``score``, from 0 to 1,
    is its per-byte probability normalized over all languages, so ambiguous or mixed-language text scores low at
    any length. ``fit`` is the fraction of bytes that do not force a new phrase: about 0.8 for prose in a trained
    language, 0.4 for random letters and 0 for an unseen script. Texts without letters, and all texts if the model
    has no languages, get ``und`` and zeros.
    """
    return (
        select_texts(docs)
        .select("doc_id", model.verdict(col("text")).alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_fit: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` identified as a trained language with a ``fit`` of at least ``min_fit``."""
    predictions = select_texts(docs, row=struct("*")).select(
        "row", model.verdict(col("text")).alias("verdict")
    )
    return predictions.where(
        (col("verdict.score") > 0) & (col("verdict.fit") >= min_fit)
    ).select("row.*")


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to a space, and return the bytes and lengths."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_OR_SPACE), np.uint8)
    is_space = data == ord(" ")
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], np.diff(
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    )
