"""End-to-end tests for pipeline runs: aborting, resuming, strict mode and storage cleanup."""

import shutil
from pathlib import Path

import pytest
from grantmill.errors import DataCheckError
from grantmill.plain_sql import plain_sql
from grantmill.plans.accounts import accounts_as_of, line_accounts_table
from grantmill.plans.applications import application_review_table, main_activity
from grantmill.plans.corrections import consultant_imputation, line_dates
from grantmill.plans.lines import line_spend_shares
from grantmill.sources.scratch import get_shared_folder
from tests.support import (
    assert_tables_equal,
    run_sql,
    to_sorted_tuples,
    write_extracts,
    write_rows,
)


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_jobs_sharing_run_name_read_invoice_extract_only_once(spark, awkward, tmp_path):
    source_dir = shutil.copytree(awkward, tmp_path / "source")
    for job in (
        line_dates,
        line_spend_shares,
        consultant_imputation,
        accounts_as_of,
        line_accounts_table,
    ):
        result_df = job(
            spark,
            str(source_dir),
            output_dir=str(tmp_path / "stages"),
            run_name="month",
        )
        assert_tables_equal(
            result_df.toArrow(), run_sql(awkward, plain_sql(job.__name__))
        )
        write_rows(source_dir / "invoice_lines.parquet", "invoice_lines", [])


def test_run_cleans_up_intermediate_results(spark, awkward, tmp_path):
    initial_folders = get_shared_folder(spark).children()
    stored_df = application_review_table(spark, awkward, output_dir=str(tmp_path))
    assert (
        get_shared_folder(spark).children() == initial_folders
        and not stored_df.isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "check"),
    [
        (application_review_table, "clashing_application_reviews"),
        (main_activity, "unmapped_activity_codes"),
        (line_dates, "unreadable_line_dates"),
    ],
)
def test_strict_jobs_raise_when_their_data_checks_fail(spark, tmp_path, job, check):
    # Synthetic rows with one violation per data quality check.
    source_dir = write_extracts(
        tmp_path,
        application_reviews=[
            {"n_doc": 1, "parecer": "E", "pontuacao": score} for score in (1.0, 2.0)
        ],
        application_details=[{"topico": "cae", "cae": "unlisted", "perc": 100.0}],
        invoice_lines=[{"n_doc": "1", "n_linha": 1, "doc_data": "soon"}],
    )
    with pytest.raises(DataCheckError, match=check):
        job(spark, source_dir, strict=True)
