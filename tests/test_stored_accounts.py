"""Typed accounts are written directly to their stage, and conflicting records are still reported."""

import pytest

from grantmill.errors import DataCheckError
from grantmill.plans.accounts import store_accounts
from grantmill.plans.run import Run
from grantmill.sources.buckets import Buckets
from tests.support import to_sorted_tuples, write_extracts

# Synthetic tax number and figures. 2010 has exact duplicates, and 2011 has conflicting values.
NIF = "500000000"
ASSETS_BY_YEAR = ((2010, "1"), (2010, "1"), (2011, "1"), (2011, "2"), (2012, "3"))
ACCOUNTS = [
    {"nif": NIF, "ano": year, "ativo_total": assets} for year, assets in ASSETS_BY_YEAR
]


def test_accounts_are_written_once(spark, tmp_path, monkeypatch):
    original_write, written_dirs = Buckets.write, []

    def spy_write(buckets, df, output_dir, *args):
        written_dirs.append(output_dir)
        original_write(buckets, df, output_dir, *args)

    monkeypatch.setattr(Buckets, "write", spy_write)
    with Run(
        spark,
        write_extracts(tmp_path / "source", company_accounts=ACCOUNTS),
        str(tmp_path / "output"),
    ) as run:
        stored_df = store_accounts(run)
    assert len(written_dirs) == 1 and to_sorted_tuples(
        stored_df, "ano", "ativo_total"
    ) == [(2010, 1), (2012, 3)]
    assert to_sorted_tuples(run.load_report("clashing_company_accounts")) == [
        ("a", NIF, 2011)
    ]


def test_strict_run_fails_on_conflicts_without_storing_accounts(spark, tmp_path):
    source_dir = write_extracts(tmp_path / "source", company_accounts=ACCOUNTS)
    with pytest.raises(DataCheckError), Run(
        spark, source_dir, str(tmp_path / "output"), strict=True
    ) as run:
        store_accounts(run)
    assert not run.table("company_accounts").exists()
