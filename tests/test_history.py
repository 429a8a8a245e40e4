"""Tests for point-in-time supplier history features, using a synthetic sequence of loads."""

from datetime import datetime

from grantmill.plans.lines import supplier_history_features
from tests.small_agency import rows
from tests.support import to_sorted_tuples, write_extracts


def test_supplier_history_counts_only_line_versions_valid_at_load_time(spark, tmp_path):
    history_rows = rows(
        "day n_proj n_doc n_linha doc_nif desp_eleg amostra an_eleg_v",
        (1, 1, "1", 1, "S", 10.0, "x", 4.0),
        (1, 1, "1", 2, "S", 5.0, None, 0.0),
        (2, 1, "1", 1, "S", 10.0, "x", 4.0),  # Exact duplicate.
        (3, 1, "1", 2, "S", 6.0, None, 0.0),  # Same key with conflicting values.
        (
            5,
            1,
            "3",
            1,
            "T",
            10.0,
            "x",
            10.0,
        ),  # The line is reassigned to another supplier.
        (
            6,
            1,
            "2",
            9,
            "S",
            99.0,
            "x",
            0.0,
        ),  # Late-arriving version, already superseded.
    )
    # Each probe row is the only line in its project, and also counts toward the history of later probe rows.
    probe_rows = [
        {"day": day, "n_proj": 100 + day, "n_doc": "1", "n_linha": 1, "doc_nif": "S"}
        for day in (1, 3, 4, 7)
    ]
    for row in (lines := history_rows + probe_rows):
        row["loaded_at"] = datetime(2020, 1, row.pop("day"))
    history_df = supplier_history_features(
        spark, write_extracts(tmp_path, invoice_lines=lines)
    )
    assert to_sorted_tuples(
        history_df.selectExpr(
            "n_proj", "nif_fornecedor", "day(first_loaded_at)", *history_df.columns[5:]
        )
    ) == [
        (1, "T", 1, 0, 0, 0, 0, 0, None),
        (101, "S", 1, 0, 0, 0, 0, 0, None),
        (103, "S", 3, 3, 2, 1, 1, 15, 1),
        (104, "S", 4, 3, 3, 1, 1, 10, 1),
        (107, "S", 7, 3, 3, 0, 0, 0, None),
    ]
