"""Tests for stored tables, change logs and scratch space."""

import pytest

from grantmill.errors import MissingTableError, RowIntegrityError
from grantmill.operators.guards import SameKeys, UniqueKeysGuard
from grantmill.operators.keys import get_last_row_per_key
from grantmill.plans.run import Run
from grantmill.sources.change_log import BATCH_COLUMN, ChangeLog
from grantmill.sources.locations import Location
from grantmill.sources.retention import find_superseded_folders
from grantmill.sources.scratch import (
    materialize,
    passing_scratch,
    release,
    create_scratch_folder,
    get_shared_folder,
)
from grantmill.sources.stored_table import StoredTable
from tests.support import create_df, to_sorted_tuples

SCHEMA = "agency string, v int"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def test_overwriting_one_agency_preserves_other_partitions(spark, folder):
    StoredTable(folder).replace(
        create_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]), ["agency"]
    )
    StoredTable(folder, "a").replace(create_df(spark, SCHEMA, [("a", 2)]), ["agency"])
    StoredTable(folder, "c").replace(create_df(spark, SCHEMA, []), ["agency"])
    assert to_sorted_tuples(StoredTable(folder).read()) == [("a", 2), ("b", 1)]
    assert to_sorted_tuples(StoredTable(folder, "b").read()) == [("b", 1)]

    StoredTable(folder).replace(create_df(spark, SCHEMA, [("b", 3)]), ["agency"])
    assert to_sorted_tuples(StoredTable(folder).read()) == [("b", 3)]


def test_unusual_agency_names_round_trip_as_partition_values(spark, folder):
    rows = [("", 1), (" a ", 2), ("01", 3), ("x/y=z%20é", 4)]
    assert (
        to_sorted_tuples(
            StoredTable(folder).replace(create_df(spark, SCHEMA, rows), ["agency"])
        )
        == rows
    )
    partitions = {
        (agency,): create_df(spark, "v int", [(value,)]) for agency, value in rows
    }
    StoredTable(folder).replace_parts(
        partitions, ["agency"], create_df(spark, SCHEMA, []).schema
    )
    assert to_sorted_tuples(StoredTable(folder).read()) == rows


def test_partitions_keep_their_own_schemas(spark, folder):
    common_schema = create_df(spark, SCHEMA, []).schema
    partitions = {
        ("a",): create_df(spark, "v int, x int", [(1, 2)]),
        ("b",): create_df(spark, "y int", [(3,)]),
    }
    StoredTable(folder).replace_parts(partitions, ["agency"], common_schema)
    assert to_sorted_tuples(StoredTable(folder).read()) == [
        ("a", 1, 2, None),
        ("b", None, None, 3),
    ]
    StoredTable(folder, "b").replace_parts(
        {("b",): create_df(spark, "z int", [(4,)])}, ["agency"], common_schema
    )
    assert {
        partition: df.columns
        for partition, df in StoredTable(folder).read_parts().items()
    } == {
        ("a",): ["v", "x"],
        ("b",): ["z"],
    }


def test_read_aligns_label_columns_named_differently_across_runs(spark, folder):
    StoredTable(folder).replace(
        create_df(spark, "agency string, FOZ int, `Foz~2` int", [("a", 1, 2)])
    )
    StoredTable(folder, "b").replace(
        create_df(spark, "agency string, Foz int", [("b", 3)])
    )
    assert to_sorted_tuples(StoredTable(folder).read(), "agency", "FOZ", "Foz~2") == [
        ("a", 1, 2),
        ("b", None, 3),
    ]


def test_marker_can_be_published_after_failed_attempt(folder, monkeypatch):
    original_hadoop = Location.hadoop

    def fail_before_renaming(location):
        if location.name == "marker":
            raise OSError("made-up failure")
        return original_hadoop(location)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "hadoop", fail_before_renaming)
        folder.publish("marker", "first")
    folder.publish("marker", "second")
    assert [entry.read_text() for entry in folder.children()] == ["second"]


def test_uncommitted_write_is_never_read(spark, folder):
    table = StoredTable(folder)
    table.versions.draft(create_df(spark, SCHEMA, [("a", 0)]))
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(create_df(spark, SCHEMA, [("a", 1)]))
    table.versions.draft(create_df(spark, SCHEMA, [("a", 2)]))
    assert to_sorted_tuples(table.read()) == [("a", 1)]


@pytest.mark.parametrize(
    "values", [[1], [1, 2, 2], [1, 1]], ids=["lost", "doubled", "lost and doubled"]
)
def test_rejects_stage_with_mismatched_keys(spark, tmp_path, values):
    run = Run(spark, "unused", str(tmp_path))
    original_df = run.store(
        "stage", create_df(spark, SCHEMA, [("a", 1), ("a", 2)]), UniqueKeysGuard(["v"])
    )
    with pytest.raises(RowIntegrityError):
        run.store(
            "stage",
            create_df(spark, SCHEMA, [("a", value) for value in values]),
            SameKeys(original_df, ["v"]),
        )
    assert to_sorted_tuples(run.load("stage")) == [("a", 1), ("a", 2)]


def test_rejects_stage_with_duplicate_keys(spark, tmp_path):
    with pytest.raises(RowIntegrityError, match="repeated key"):
        Run(spark, "unused", str(tmp_path)).store(
            "stage", create_df(spark, SCHEMA, [("a", 1)] * 2), UniqueKeysGuard(["v"])
        )


def test_background_task_error_fails_run(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), Run(spark, "unused", str(tmp_path)) as run:
        run.meanwhile(lambda: 1 / 0)


def test_change_log_skips_replayed_batches_and_compaction_preserves_data(spark, folder):
    log = ChangeLog(
        folder,
        lambda changes_df: get_last_row_per_key(changes_df, ["agency"], BATCH_COLUMN),
        compact_after=2,
    )
    for batch_id, agency in enumerate("abaac"):
        log.append(create_df(spark, SCHEMA, [(agency, batch_id)]), batch_id)
        log.append(create_df(spark, SCHEMA, [(agency, -1)]), batch_id)
    assert to_sorted_tuples(log.read()) == [("a", 3), ("b", 1), ("c", 4)]
    assert log.changes().count() == 4
    assert to_sorted_tuples(log.last_changes()) == [("c", 4, 4)]


def test_compacted_rows_are_not_rewritten_on_every_compaction(spark, folder):
    log = ChangeLog(folder, compact_after=2)
    for batch_id in range(7):
        log.append(create_df(spark, SCHEMA, [("a", batch_id)]))
    assert sorted(
        version.read().count() for version in log.versions.newest_first()
    ) == [1] * 7 + [3, 3]
    assert to_sorted_tuples(log.read(), "v") == [(batch_id,) for batch_id in range(7)]


def test_only_unreferenced_versions_are_superseded(spark, folder):
    df = create_df(spark, SCHEMA, [("a", 1)])
    for agency in ("b", None, "a", "a"):
        StoredTable(folder / "stages/one", agency).replace(df)
    StoredTable(folder / "stages/one").versions.draft(df)
    log = ChangeLog(folder / "log", compact_after=1)
    for _ in range(3):
        log.append(df)
    superseded_paths = [
        location.path.removeprefix(folder.path).rpartition("-")[0]
        for location in find_superseded_folders(folder)
    ]
    assert superseded_paths == [
        "/log/00000001",
        "/log/00000002",
        "/stages/one/00000001",
        "/stages/one/00000003",
    ]


def test_materialize_writes_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_context_only_removes_folders_created_inside_it(spark):
    outer_folder = create_scratch_folder(spark)
    with passing_scratch():
        inner_folder = create_scratch_folder(spark)
    assert [
        folder.exists()
        for folder in (outer_folder, inner_folder, create_scratch_folder(spark))
    ] == [True, False, True]


def test_retained_result_outlives_scratch_context_until_released(spark):
    initial_folders = get_shared_folder(spark).children()
    with passing_scratch() as retain:
        retained_df = retain(materialize(materialize(spark.range(3))))
    assert (
        retained_df.count() == 3
        and len(get_shared_folder(spark).children()) == len(initial_folders) + 1
    )
    release(retained_df)
    assert get_shared_folder(spark).children() == initial_folders
