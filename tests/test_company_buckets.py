"""Tests that accounts are bucketed by company and that lookups shuffle only the requested rows."""

import pytest

from grantmill.features.accounts import (
    APPLICANT,
    COMPANY_BUCKET_COLUMNS,
    build_accounts_features,
    build_typed_accounts,
)
from grantmill.operators.periods import exact_lags, exact_lags_for_keys
from grantmill.plans.accounts import store_accounts
from grantmill.plans.run import Run
from grantmill.session import configured, job_settings
from grantmill.sources import buckets
from grantmill.sources.buckets import Buckets
from grantmill.sources.extracts import Extracts
from tests.support import create_df, to_sorted_tuples, write_extracts
from tests.test_line_buckets import get_shuffled_columns
from tests.test_project_buckets import NO_BROADCAST_CONF

# Synthetic tax numbers and financial figures.
COMPANY_NIFS = [str(500_000_000 + i) for i in range(200)]
ACCOUNTS = [
    {"nif": nif, "ano": year, "ativo_total": str(year)}
    for nif in COMPANY_NIFS
    for year in (2010, 2011, 2012)
]
PROJECTS_SCHEMA = "agency string, n_proj long, nif_promotor string, ano_cand int"


@pytest.fixture(scope="module")
def accounts(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("companies")
    source_dir = write_extracts(base_dir / "source", company_accounts=ACCOUNTS)
    with pytest.MonkeyPatch.context() as patch, Run(
        spark, source_dir, str(base_dir / "output")
    ) as run:
        patch.setattr(buckets, "MOST_ROWS", 200)
        store_accounts(run)
    return run.load("company_accounts")


def test_lookup_does_not_shuffle_bucketed_accounts(spark, accounts, capsys):
    nif = COMPANY_NIFS[0]
    projects = [
        ("a", 1, nif, 2013),
        ("a", 2, nif, 2011),
        ("a", 3, None, 2013),
        ("b", 4, nif, 2013),
    ]
    with job_settings(spark), configured(spark, NO_BROADCAST_CONF):
        features_df = build_accounts_features(
            create_df(spark, PROJECTS_SCHEMA, projects),
            ["n_proj"],
            accounts,
            [APPLICANT],
        )
        features_df.explain("formatted")
        actual = to_sorted_tuples(
            features_df,
            "n_proj",
            "prom_ativo_total_t1",
            "prom_ativo_total_t2",
            "prom_falta_ies_t2",
        )
    shuffled_columns = get_shuffled_columns(capsys.readouterr().out)
    assert "t1" in shuffled_columns and not {"ativo_total", "values"} & shuffled_columns
    assert actual == [
        (1, 2012, 2011, 0),
        (2, 2010, None, 1),
        (3, None, None, 1),
        (4, None, None, 1),
    ]


def test_exact_lags_for_keys_matches_filtered_exact_lags(spark):
    history_rows = [("a", 1, 10), ("a", 2, None), ("b", 1, 30), ("a", 2**31 - 1, 40)]
    lookup_keys = [
        ("a", 3),
        ("a", 3),
        ("a", 4),
        ("a", None),
        (None, 2),
        ("a", -(2**31)),
    ]
    history_df = create_df(spark, "k string, year int, x int", history_rows)
    keys_df = create_df(spark, "k string, year int", lookup_keys)
    actual_df = exact_lags_for_keys(history_df, keys_df, ["k"], "year", (1, 2))
    expected_df = exact_lags(history_df, ["k"], "year", (1, 2)).where(
        "k = 'a' AND year IN (3, 4)"
    )
    assert actual_df.count() == 2 and set(actual_df.collect()) == set(
        expected_df.collect()
    )


@pytest.mark.parametrize("n_repeats", [0, 2000])
def test_hot_key_duplicates_are_reduced_before_shuffle(
    spark, tmp_path, capsys, n_repeats
):
    source_dir = write_extracts(
        tmp_path, company_accounts=ACCOUNTS + ACCOUNTS[:1] * n_repeats
    )
    typed_df = build_typed_accounts(
        Extracts(spark, source_dir)["company_accounts"],
        Buckets(COMPANY_BUCKET_COLUMNS, 3),
    ).rows
    typed_df.explain()
    assert ("REPARTITION_BY_NUM" in capsys.readouterr().out) == (n_repeats == 0)
    assert typed_df.count() == len(ACCOUNTS)
