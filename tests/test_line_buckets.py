"""Invoice line stages share the same bucketing, so the wide rows are shuffled only once."""

import re

from grantmill.features.line_joins import LINE_BUCKET_COLUMNS, join_on_line_key, changed
from grantmill.operators.guards import SameKeys
from grantmill.plans import ineligibility
from grantmill.plans.run import LINE_TABLE, Run
from grantmill.sources import buckets
from grantmill.sources.buckets import Buckets
from grantmill.sources.versions import Versions
from grantmill.vocabulary import LINE_KEY
from tests.small_agency import write_small_agency
from tests.support import create_df, to_sorted_tuples


def get_shuffled_columns(plan: str) -> set[str]:
    """Return the input columns of all Exchange nodes in a formatted query plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+]: \[(.*)]$", plan, re.MULTILINE
    )
    return {
        column.partition("#")[0]
        for columns in exchange_inputs
        for column in columns.split(", ")
    }


def test_stages_do_not_shuffle_wide_line_or_account_columns(
    spark, configure, tmp_path, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(buckets, "MOST_ROWS", 2)
    original_draft, stage_dfs = Versions.draft, {}

    def draft_spy(versions, df, *args):
        stage_dfs[versions.folder.name] = df
        return original_draft(versions, df, *args)

    monkeypatch.setattr(Versions, "draft", draft_spy)
    write_small_agency(tmp_path / "source")
    with Run(spark, str(tmp_path / "source"), str(tmp_path / "output")) as run:
        ineligibility.transform(run)

    def get_shuffle_inputs(stage: str) -> set[str]:
        stage_dfs[stage].explain("formatted")
        return get_shuffled_columns(capsys.readouterr().out)

    for stage in ("merged_line_table", "corrected_line_table", "derived_line_table"):
        assert "n_linha" in get_shuffle_inputs(stage) and not {
            "desp_eleg",
            "total_desp_eleg_proj",
        } & get_shuffle_inputs(stage)
    assert get_shuffle_inputs("known_values_table") == set()
    final_shuffle_inputs = {
        name
        for name in get_shuffle_inputs(ineligibility.FEATURE_TABLE)
        if not name.startswith("_")
    }
    assert final_shuffle_inputs == {"agency", "n_proj", "n_linha"}
    assert run.table("line_accounts_table").last_write().buckets.n == 3
    assert run.load(ineligibility.FEATURE_TABLE).count() == 5
    assert spark.catalog.listTables(pattern="grantmill_*") == []


def test_bucketed_table_supports_unusual_names_and_empty_input(spark, tmp_path):
    schema = "agency string, n_proj long, n_linha long, `a, b.c/:d` int"
    df = create_df(spark, schema, [("", 1, 1, 5), ("01", 1, 2, None)])
    run = Run(spark, "", str(tmp_path / "with space"))
    stored_df = run.store(
        LINE_TABLE, df, SameKeys(df, LINE_KEY), buckets=Buckets(LINE_BUCKET_COLUMNS, 3)
    )
    assert run.load(LINE_TABLE).columns == df.columns and to_sorted_tuples(
        run.load(LINE_TABLE)
    ) == to_sorted_tuples(df)
    assert to_sorted_tuples(run.table(LINE_TABLE).of("01").read()) == [
        ("01", 1, 2, None)
    ]
    empty_df = stored_df.where("n_linha > 2")
    assert (
        run.store_lines(
            "empty", join_on_line_key(empty_df, df.select(*LINE_KEY)), empty_df
        ).collect()
        == []
    )


def test_line_joins_include_agency_in_join_key(spark):
    lines_df = create_df(
        spark,
        "agency string, n_proj long, n_linha long, x int",
        [("a", 1, 1, 1), ("b", 1, 1, 2)],
    )
    right_df = lines_df.where("agency = 'b'").withColumnRenamed("x", "y")
    assert to_sorted_tuples(join_on_line_key(lines_df, right_df), "x", "y") == [
        (1, None),
        (2, 2),
    ]
    doubled_df = changed(lines_df, ["x"], lambda df: df.withColumn("x", df.x * 2))
    assert to_sorted_tuples(doubled_df, "agency", "x") == [("a", 2), ("b", 4)]
