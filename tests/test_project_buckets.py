"""Bucketing by project lets lookup joins run without shuffling the invoice lines."""

import pytest

from grantmill.features.accounts import LINE_ROLES, build_accounts_features
from grantmill.features.corrections import correct_lines
from grantmill.features.line_joins import LINE_BUCKET_COLUMNS, PROJECT_BUCKET_COLUMNS
from grantmill.operators.joins import left_join
from grantmill.plans import ineligibility
from grantmill.plans.lines import bucketed_lines
from grantmill.plans.run import LINE_TABLE, Run
from grantmill.session import configured, job_settings
from grantmill.sources import buckets
from grantmill.sources.versions import Versions
from grantmill.vocabulary import LINE_KEY
from tests.small_agency import write_small_agency
from tests.support import to_sorted_tuples, write_extracts
from tests.test_line_buckets import get_shuffled_columns

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def transformed(spark, tmp_path_factory):
    """Transform the small agency dataset with two buckets; return the run and the DataFrame written by each stage."""
    base_dir = tmp_path_factory.mktemp("projects")
    original_draft = Versions.draft
    stage_dfs = {}

    def draft_spy(versions, df, *args):
        stage_dfs[versions.folder.name] = df
        return original_draft(versions, df, *args)

    write_small_agency(base_dir / "source")
    with pytest.MonkeyPatch.context() as patch, Run(
        spark, str(base_dir / "source"), str(base_dir / "output")
    ) as run:
        patch.setattr(buckets, "MOST_ROWS", 3)
        patch.setattr(buckets, "MOST_SKEW", 2)
        patch.setattr(Versions, "draft", draft_spy)
        ineligibility.transform(run)
    return run, stage_dfs


@pytest.fixture
def shuffled_by(spark, transformed, capsys):
    def get_shuffle_inputs(stage: str) -> set[str]:
        with job_settings(spark), configured(spark, NO_BROADCAST_CONF):
            transformed[1][stage].explain("formatted")
        return get_shuffled_columns(capsys.readouterr().out)

    return get_shuffle_inputs


@pytest.mark.parametrize(
    "stage",
    [
        LINE_TABLE,
        "merged_line_table",
        "derived_line_table",
        ineligibility.FEATURE_TABLE,
    ],
)
def test_lookup_joins_do_not_shuffle_lines(shuffled_by, stage):
    shuffled_columns = shuffled_by(stage)
    assert shuffled_columns and not {"n_linha", "_other_n_linha"} & shuffled_columns


@pytest.mark.parametrize(
    ("n_hot", "columns"), [(0, PROJECT_BUCKET_COLUMNS), (400, LINE_BUCKET_COLUMNS)]
)
def test_skewed_project_falls_back_to_bucketing_by_line(
    spark, tmp_path, monkeypatch, n_hot, columns
):
    monkeypatch.setattr(buckets, "MOST_ROWS", 100)
    keys = [
        *((project, 1) for project in range(1, 401)),
        *((0, line) for line in range(n_hot)),
    ]
    rows = [
        {"n_proj": project, "n_linha": line, "n_doc": document}
        for project, line in keys
        for document in "12"
    ]
    with Run(
        spark,
        write_extracts(tmp_path / "source", invoice_lines=rows),
        str(tmp_path / "output"),
    ) as run:
        lines_df, bucket_spec = bucketed_lines(run)
        assert bucket_spec.columns == columns
        assert to_sorted_tuples(lines_df, "n_proj", "n_linha", "n_doc") == sorted(
            (*key, 2) for key in keys
        )


def test_skew_join_still_applies_under_job_settings(spark, capsys):
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id div 10) AS k", "xxhash64(id) AS v"
    )
    # Scale the AQE thresholds down to match the test data size.
    skew_conf = NO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with job_settings(spark), configured(spark, skew_conf):
        result_df = left_join(
            df, df.groupBy("k").max("v").toDF("k", "high"), ["k"]
        ).selectExpr("count_if(v <= high)")
        assert result_df.collect()[0][0] == 300_000
        result_df.explain()
    assert "Join(skew=true)" in capsys.readouterr().out


def test_per_project_accounts_join_avoids_shuffle_and_matches_per_line_result(
    transformed, shuffled_by
):
    run, _ = transformed
    assert shuffled_by("line_accounts_table") == set()
    expected_df = build_accounts_features(
        run.load("corrected_line_table"),
        LINE_KEY,
        run.load("company_accounts"),
        LINE_ROLES,
    )
    stored_df = run.load("line_accounts_table")
    assert stored_df.dtypes == expected_df.dtypes and to_sorted_tuples(
        stored_df
    ) == to_sorted_tuples(expected_df)


def test_consultancy_join_does_not_shuffle_corrected_dates(spark, transformed, capsys):
    run, _ = transformed
    large_consultancies_df = spark.range(10**8).selectExpr(
        "'a' AS agency", "string(id) AS nif"
    )
    with job_settings(spark):
        corrected_df = correct_lines(
            run.load("merged_line_table"),
            run.extracts["lookup_lists"],
            large_consultancies_df,
        )
        corrected_df.explain("formatted")
    shuffled_columns = get_shuffled_columns(capsys.readouterr().out)
    assert (
        "nif_fornecedor" in shuffled_columns
        and not {"data_fatura", "data_pagamento"} & shuffled_columns
    )
