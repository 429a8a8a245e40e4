import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm.corpus import read_table
from grantmill.llm.language_id import (
    Lanes,
    SuffixAutomaton,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from grantmill.llm.queries import document_languages
from tests.llm.support import documents, with_ids, random_text
from tests.support import create_df, to_sorted_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ENGLISH_TEXT = (
    "The weather was fine, and the children went down to the river with their father. "
)
GREEK_TEXT = (
    "Ο καιρός ήταν καλός και τα παιδιά κατέβηκαν στο ποτάμι με τον πατέρα τους. "
)


def brute_force_phrase_count(sample: str, text: str) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


def assert_parsed_into_longest_matches(sample: str, texts: list[str]) -> None:
    lanes = Lanes.of(
        np.frombuffer("".join(texts).encode(), np.uint8),
        np.array([len(text) for text in texts]),
    )
    expected = [brute_force_phrase_count(sample, text) for text in texts]
    assert list(SuffixAutomaton.of(sample.encode()).count_phrases(lanes)) == expected


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(
        st.tuples(st.text("abcd", min_size=1, max_size=60), st.integers(1, 300)),
        min_size=1,
        max_size=4,
    ),
)
def test_automaton_parses_into_longest_matches(sample, patterns):
    assert_parsed_into_longest_matches(
        sample, [pattern * n_repeats for pattern, n_repeats in patterns]
    )


def test_phrases_cross_lane_boundaries_but_not_text_boundaries():
    rng = random.Random(1)
    sample = random_text(rng, 1000)
    assert_parsed_into_longest_matches(
        sample, [sample, sample[:512], sample[512:2048], random_text(rng, 2000), "w"]
    )
    assert_parsed_into_longest_matches(
        "a" * 7, ["a" * length for length in (511, 512, 513, 1024, 20_000)]
    )


def test_held_out_documents_are_classified_correctly(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions = document_languages(spark, folder).join(
        read_table(spark, folder, "documents"), "doc_id"
    )
    eval_df = predictions.where("held_out AND lang_pred != 'und'")
    metrics = "count(*)", "avg(int(lang = lang_pred))", "min(score)", "max(score)"
    n_docs, accuracy, min_score, max_score = eval_df.selectExpr(*metrics).first()
    assert n_docs > 200 and accuracy > 0.97 and 0 < min_score <= max_score <= 1


def test_edge_case_texts_ties_and_unknown_scripts(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (2, ENGLISH_TEXT, "en-twin"),
        (3, GREEK_TEXT, "el"),
    ]
    rows += [(4, "zzz", None), (5, None, "xx"), (6, "42", "xx")]
    model = train_language_model(create_df(spark, LABELLED_SCHEMA, rows))
    assert list(model.automata) == ["el", "en", "en-twin"]
    texts = [
        None,
        "",
        "12 ... 🙂",
        "THE RIVER",
        "ΣΤΟ ΠΟΤΆΜΙ",
        ENGLISH_TEXT * 100 + GREEK_TEXT * 20_000,
        "漢字のテキスト",
    ]
    docs = documents(spark, [*with_ids(texts), (3, texts[3])])
    result = to_sorted_tuples(
        identify_languages(docs, model).selectExpr(
            "doc_id", "lang_pred", "round(score, 3)"
        )
    )
    assert result[:-1] == [
        *((n, "und", 0) for n in range(3)),
        *[(3, "en", 0.5)] * 2,
        (4, "el", 1),
        (5, "el", 1),
    ]
    assert to_sorted_tuples(drop_unidentified(docs, model), "doc_id") == [
        (3,),
        (3,),
        (4,),
        (5,),
    ]


def test_predictions_match_brute_force_and_mixed_text_scores_low(spark):
    rng = random.Random(2)
    scripts = {"first": "abcdef", "second": "defghi", "third": "uvwxyz"}
    samples = {
        lang: "".join(rng.choices(letters, k=300 + 10 * len(lang)))
        for lang, letters in scripts.items()
    }
    texts = [
        "".join(rng.choices(letters, k=n))
        for letters in scripts.values()
        for n in (5, 40, 900)
    ]
    texts.append(texts[2] + texts[8])

    def brute_force_predict(text: str) -> tuple:
        bits = {
            lang: brute_force_phrase_count(sample, text) * (math.log2(len(sample)) + 8)
            for lang, sample in samples.items()
        }
        likelihoods = {
            lang: 2 ** (-n_bits / len(text)) for lang, n_bits in bits.items()
        }
        return max(likelihoods, key=likelihoods.get), pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values())
        )

    model = train_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [(0, sample, lang) for lang, sample in samples.items()],
        )
    )
    result = to_sorted_tuples(
        identify_languages(documents(spark, with_ids(texts)), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert result == [
        (doc_id, *brute_force_predict(text)) for doc_id, text in enumerate(texts)
    ]
    assert result[-1][2] < 0.6 and result[2][2] > 0.95


def test_training_sample_size_is_bounded(spark):
    labelled = create_df(
        spark,
        LABELLED_SCHEMA,
        [
            (n, f"{chr(97 + n % 26) * n} {ENGLISH_TEXT}", f"l{n % 3}")
            for n in range(300)
        ],
    )
    model = train_language_model(labelled, sample_docs=10, total_bytes=3600)
    assert len(model.automata) == 3 and all(
        0 < automaton.sample_bytes <= 1200 for automaton in model.automata.values()
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(labelled, total_bytes=2048)


def test_model_without_labels_predicts_undetermined(spark):
    model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, [(1, ENGLISH_TEXT, None)])
    )
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, ENGLISH_TEXT)]), model)
    ) == [(1, "und", 0, 0)]
