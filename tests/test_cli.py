"""Tests for the command-line interface."""

import pytest

from grantmill.cli import main
from tests.support import to_sorted_tuples, write_extracts


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "foreign_sales_flag: Whether each project's applicant sold abroad"
        in capsys.readouterr().out
    )


def test_job_saves_output_for_selected_agency(spark, tmp_path):
    sales = [
        {"agency": agency, "topico": "venda", "vendas_pre": 5.0} for agency in "ab"
    ]
    source_dir = write_extracts(tmp_path / "source", application_details=sales)
    output_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "job",
                "foreign_sales_flag",
                source_dir,
                "--agency",
                "b",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(output_dir)) == [("b", 1, 1)]


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["job", "stream_line_alerts", "anywhere", "--strict"])
    assert "does not take --strict" in capsys.readouterr().err


def test_run_reports_missing_upstream_stage(spark, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "anywhere",
                str(tmp_path),
                "--target",
                "anulacoes",
                "--no-transform",
            ]
        )
        == 1
    )
    assert "annulment_feature_table has no finished write" in capsys.readouterr().err
