"""Tests that the accounts audit shuffles only the matched accounts."""

from grantmill.features.accounts import APPLICANT, build_accounts_audit
from grantmill.plans.accounts import load_validated_accounts
from grantmill.plans.run import Run
from grantmill.session import configured
from grantmill.sources import buckets
from tests.support import create_df, to_sorted_tuples, write_extracts
from tests.test_company_buckets import ACCOUNTS, COMPANY_NIFS, PROJECTS_SCHEMA
from tests.test_line_buckets import get_shuffled_columns
from tests.test_project_buckets import NO_BROADCAST_CONF


def test_audit_selects_first_match_per_lag_without_shuffling_all_accounts(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(buckets, "MOST_ROWS", 200)
    nif = COMPANY_NIFS[0]
    rows = [
        ("a", 1, nif, 2011, 1),
        ("a", 1, nif, 2013, 2),
        ("a", 1, nif, 2012, 3),
        ("a", 2, nif, 2000, 1),
    ]
    lines_df = create_df(spark, f"{PROJECTS_SCHEMA}, n_linha long", rows)
    source_dir = write_extracts(tmp_path / "source", company_accounts=ACCOUNTS)
    with Run(spark, source_dir, str(tmp_path / "output")) as run, configured(
        spark, NO_BROADCAST_CONF
    ):
        audit_df = build_accounts_audit(
            lines_df, "n_linha", load_validated_accounts(run), [APPLICANT]
        )
        audit_df.explain("formatted")
        assert to_sorted_tuples(audit_df, "n_proj", "ano_t1", "ativo_total_t2") == [
            (1, 2010, 2011),
            (2, None, None),
        ]
    shuffled_columns = get_shuffled_columns(capsys.readouterr().out)
    assert (
        shuffled_columns
        and not {"values", "ativo_total", "ativo_total_t1", "ativo_total_t2"}
        & shuffled_columns
    )
