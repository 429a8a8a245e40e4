"""Tests for refreshing the feature table of the small agency dataset."""

import pytest
from grantmill.plans.ineligibility import FEATURE_TABLE
from grantmill.plans.run import Run
from tests.support import create_df, to_sorted_tuples


def test_strict_run_only_reuses_stages_stored_in_strict_mode(spark, tmp_path):
    lenient_run, strict_run = (
        Run(spark, "", str(tmp_path), strict=strict) for strict in (False, True)
    )
    lenient_run.digests = strict_run.digests = {"source": "same"}
    df = create_df(spark, "agency string, x int", [("a", 1)])
    lenient_run.store("stage", df)
    assert lenient_run.is_current("stage", ["source"]) and not strict_run.is_current(
        "stage", ["source"]
    )
    strict_run.store("stage", df)
    assert lenient_run.is_current("stage", ["source"]) and strict_run.is_current(
        "stage", ["source"]
    )
