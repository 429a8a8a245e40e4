"""Detect licence notices with a positional index of their rarest words, using only built-in Spark expressions.

The first scan computes the document frequency of each word in the notices. The words with the highest inverse
document frequency (IDF) get *postings*: a notice and the word's offset in it. The second scan looks up each indexed
word of a text. Every posting votes for a position of its notice, so postings that agree are evidence of a match there.
Candidates that score high enough have their mandatory phrases verified word by word.

No text is shuffled. The index size depends only on the notices, so it is embedded in the plan as a literal.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from grantmill.llm.corpus import select_texts
from grantmill.llm.licence_notices import BASE_NOTICES, LICENCE_NOTICES, NoticeTemplate

# A word is a run of anything but ASCII punctuation, whitespace and control characters. Lowercase A-Z before matching.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Texts are searched in segments of this many words, so the postings held in memory do not grow with text length.
SEGMENT_WORDS = 2048


class Template(NamedTuple):
    """A notice's ``words`` and mandatory ``phrases``, keyed by offset from the start of the first mandatory phrase."""

    label: str
    words: Mapping[int, str]
    phrases: Mapping[int, Sequence[str]]

    @classmethod
    def of(cls, notice: NoticeTemplate) -> "Template":
        words, phrases = [], {}
        for i, part in enumerate(
            re.split(r"\[(.*?)]", notice.wording, flags=re.DOTALL)
        ):
            tokens = re.findall(_WORD_PATTERN, part.encode().lower().decode())
            if tokens and i % 2:
                phrases[len(words)] = tokens
            words += tokens
        if not phrases:
            raise ValueError(
                f"a notice for {notice.label} has no mandatory phrase in square brackets"
            )
        first = min(phrases)
        return cls(
            notice.label,
            dict(enumerate(words, -first)),
            {pos - first: tokens for pos, tokens in phrases.items()},
        )

    def rare_offsets(self, idf: Mapping[str, int], n_rare: int) -> list[int]:
        """Return the offsets of the rarest words, starting with the anchor.

        The anchor is the rarest word of the first mandatory phrase, so every match contains it.
        """
        by_rarity = sorted(self.words, key=lambda offset: -idf[self.words[offset]])
        anchor = next(
            offset for offset in by_rarity if 0 <= offset < len(self.phrases[0])
        )
        return [anchor, *(offset for offset in by_rarity if offset != anchor)][:n_rare]


def scan_licences(
    docs: DataFrame,
    notices: Sequence[NoticeTemplate] = (*BASE_NOTICES, *LICENCE_NOTICES),
    *,
    n_rare: int = 6,
    slack: int = 4,
    min_score: float = 0.5,
    stretch: int = SEGMENT_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``matches``, their sorted distinct ``labels`` and best ``score``.

    A match holds ``word`` (the zero-based position where the notice's first mandatory phrase starts), ``notice`` (its
    index in ``notices``), ``label`` and ``score``: the IDF-weighted fraction of the notice's ``n_rare`` rarest words
    found within ``slack`` words of their expected position. A match must reach ``min_score`` and have every mandatory
    phrase within the same tolerance. A notice consisting of a single phrase matches every occurrence with score 1.

    Matches may overlap and are sorted by position, then by notice. A text with no matches, including an empty or null
    one, scores 0. Ties in IDF are broken in favour of the earlier word. Duplicate rows are all returned, and each
    counts towards the document frequencies. Invalid UTF-8 bytes are treated as letters.
    """
    if not notices or min(n_rare, stretch) < 1 or slack < 0:
        raise ValueError(
            "it takes a notice, n_rare and stretch of at least 1, and a slack of at least 0"
        )
    templates = [Template.of(notice) for notice in notices]
    lowered = translate(
        make_valid_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    texts = select_texts(docs).select(
        "doc_id", regexp_extract_all(lowered, lit(_WORD_PATTERN), 0).alias("words")
    )
    idf = compute_idf(
        texts, {word for template in templates for word in template.words.values()}
    )
    index = _InvertedIndex(templates, idf, n_rare, slack)

    starts = sequence(lit(0), size("words"), lit(stretch))
    matches = flatten(
        transform(
            starts, lambda start: index.matches(start, start + stretch, min_score)
        )
    )
    scanned = texts.select(
        "doc_id", size("words").cast("long").alias("n_words"), matches.alias("matches")
    )
    return scanned.withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )


def compute_idf(texts: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Compute the IDF of each ``vocabulary`` word over the ``words`` column, scaled by 1000 and at least 1.

    A word that occurs in no text is as uninformative as one that occurs in all of them, so it also gets 1.
    """
    # Add an empty string to every text as a sentinel. No real word is empty, so its count is the number of texts.
    doc_words = texts.select(
        explode(array_union("words", array(lit("")))).alias("word")
    )
    doc_freq = dict(
        doc_words.where(col("word").isin("", *vocabulary))
        .groupBy("word")
        .count()
        .collect()
    )
    idf = {
        word: 1 + round(1000 * math.log(doc_freq[""] / n))
        for word, n in doc_freq.items()
    }
    return {word: idf.get(word, 1) for word in vocabulary}


class _InvertedIndex:
    """Positional index of the templates' rare words, with expressions that search the ``words`` column for them."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[str, int],
        n_rare: int,
        slack: int,
    ):
        postings, metadata = defaultdict(list), []
        for notice_id, template in enumerate(templates):
            rare = [
                (template.words[offset], offset)
                for offset in template.rare_offsets(idf, n_rare)
            ]
            for rank, (word, offset) in enumerate(rare):
                postings[word].append(
                    {
                        "notice": notice_id,
                        "offset": offset,
                        "rank": rank,
                        "idf": idf[word],
                    }
                )
            phrases = [
                {"offset": offset, "words": words}
                for offset, words in template.phrases.items()
            ]
            metadata.append(
                {
                    "label": template.label,
                    "idf": sum(idf[word] for word, _ in rare),
                    "phrases": phrases,
                }
            )
        self.rare_words = list(postings)
        self.postings = _json_literal(
            postings,
            "map<string, array<struct<notice int, offset int, rank int, idf int>>>",
        )
        self.templates = _json_literal(
            metadata,
            "array<struct<label string, idf int, phrases array<struct<offset int, words array<string>>>>>",
        )
        self.slack = slack
        self.reach = slack + max(
            abs(offset) for template in templates for offset in template.words
        )
        self.n_neighbours = (slack + 1) * n_rare

    def matches(self, start: Column, end: Column, min_score: float) -> Column:
        """Return the verified matches that begin at a word position in ``[start, end)``."""

        def score_candidate(votes: Column, vote: Column, index: Column) -> Column:
            template = self.templates[vote.notice]
            score = (self._support(votes, vote, index) / template.idf).alias("score")
            match = struct(
                vote.word.alias("word"),
                vote.notice.alias("notice"),
                template.label.alias("label"),
                score,
            )
            return when(
                (vote.rank == 0) & (vote.word >= start) & (vote.word < end), match
            )

        def find_candidates(votes: Column) -> Column:
            return array_compact(
                transform(
                    votes, lambda vote, index: score_candidate(votes, vote, index)
                )
            )

        candidates = _let(
            self._votes(start - self.reach, end + self.reach), find_candidates
        )
        return sort_array(
            F.filter(
                candidates,
                lambda match: (match.score >= min_score) & self._has_phrases(match),
            )
        )

    def _votes(self, start: Column, end: Column) -> Column:
        """Return a vote per posting of each rare word in a segment, sorted by notice and implied start ``word``."""
        words = col("words")
        positions = sequence(greatest(start, lit(0)), least(end, size(words)))
        hits = F.filter(positions, lambda pos: get(words, pos).isin(self.rare_words))

        def to_vote(posting: Column, pos: Column) -> Column:
            notice, rank, idf = (
                posting[name].alias(name) for name in ("notice", "rank", "idf")
            )
            return struct(notice, (pos - posting.offset).alias("word"), rank, idf)

        votes = transform(
            hits,
            lambda pos: transform(
                self.postings[words[pos]], lambda posting: to_vote(posting, pos)
            ),
        )
        return sort_array(flatten(votes))

    def _support(self, votes: Column, anchor: Column, index: Column) -> Column:
        """Sum the IDF of the distinct postings that agree with the ``anchor`` vote, which sort next to it."""
        window = F.slice(
            votes,
            greatest(index + 1 - self.n_neighbours, lit(1)),
            2 * self.n_neighbours + 1,
        )
        same_notice = F.filter(window, lambda vote: vote.notice == anchor.notice)
        aligned = F.filter(
            same_notice, lambda vote: F.abs(vote.word - anchor.word) <= self.slack
        )
        distinct = array_distinct(
            transform(aligned, lambda vote: vote.dropFields("word"))
        )
        return aggregate(distinct, lit(0), lambda acc, vote: acc + vote.idf)

    def _has_phrases(self, match: Column) -> Column:
        """Check that the first mandatory phrase starts exactly at ``match.word`` and the rest are within ``slack``."""

        def is_present(phrase: Column) -> Column:
            expected_pos = match.word + phrase.offset
            slack = when(phrase.offset == 0, 0).otherwise(self.slack)
            starts = sequence(
                greatest(expected_pos - slack, lit(0)), expected_pos + slack
            )
            return exists(
                starts,
                lambda pos: F.slice("words", pos + 1, size(phrase.words))
                == phrase.words,
            )

        return forall(self.templates[match.notice].phrases, is_present)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
