"""A Bloom filter drops rows of superseded documents before the invoice lines are shuffled."""

import pytest

from grantmill.features import lines as rules
from grantmill.operators import sieve
from grantmill.plans.lines import bucketed_lines
from grantmill.plans.run import Run
from tests.support import to_sorted_tuples, write_extracts


@pytest.mark.parametrize(
    ("most_words", "most_others"), [(sieve.MOST_WORDS, 200), (100, 2000), (1, 9000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, most_words, most_others
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    df = spark.range(10_000).selectExpr("id", "nullif(string(id), '0') AS name")
    filtered_df = sieve.apply_bloom_filter(df, df.where("id < 1000"), ["name"], 1000)
    n_matching, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert (
        filtered_df.columns == df.columns
        and n_matching == 1000
        and n_false_positives <= most_others
    )


def test_superseded_documents_are_filtered_before_shuffle(spark, tmp_path, monkeypatch):
    original_kept_lines = rules.kept_lines
    shuffled_row_counts = []

    def kept_lines_spy(df, **kwargs):
        shuffled_row_counts.append(df.count())
        return original_kept_lines(df, **kwargs)

    monkeypatch.setattr(rules, "kept_lines", kept_lines_spy)
    rows = [
        {"n_proj": project, "n_linha": 1, "n_doc": document}
        for project in range(200)
        for document in "1234"
    ]
    with Run(
        spark,
        write_extracts(tmp_path / "source", invoice_lines=rows),
        str(tmp_path / "output"),
    ) as run:
        lines_df, _ = bucketed_lines(run)
        assert to_sorted_tuples(lines_df, "n_proj", "n_doc") == [
            (project, 4) for project in range(200)
        ]
    assert shuffled_row_counts[0] < 220
