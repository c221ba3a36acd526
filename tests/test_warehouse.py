"""Test that warehouse releases are atomic and never modify published files."""

from pathlib import Path

import pytest

from tests.support import to_multiset, get_physical_plan
from tieout.sources.warehouse import (
    MAX_FOLDERS,
    MissingTableError,
    Warehouse,
    publish_table,
)


def table(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, batch_id string, value int")


def test_draft_tables_are_not_visible_until_published(spark, dest):
    warehouse = Warehouse(spark, dest)
    draft = warehouse.draft()
    assert to_multiset(
        draft.replace("a", table(spark, ("k", "B0001", 1)))
    ) == to_multiset([("k", "B0001", 1)])
    draft.replace("b", table(spark), by_cycle=True)
    with pytest.raises(MissingTableError):
        warehouse.read("a")
    draft.publish()
    assert warehouse.read("a").count() == 1
    assert (warehouse.read("b").dtypes, warehouse.read("b").count()) == (
        table(spark).dtypes,
        0,
    )


def test_failed_write_preserves_previous_table(spark, dest):
    publish_table(spark.range(3), dest, "t")
    with pytest.raises(Exception, match="made up"):
        publish_table(
            spark.range(5).filter("assert_true(id < 4, 'made up') IS NULL"), dest, "t"
        )
    assert Warehouse(spark, dest).read("t").count() == 3


def test_second_concurrent_draft_fails_to_publish(spark, dest):
    first_draft = Warehouse(spark, dest).draft()
    second_draft = Warehouse(spark, dest).draft()
    first_draft.marks["winner"] = "first"
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert Warehouse(spark, dest).current().marks == {"winner": "first"}


def test_upsert_rewrites_only_affected_partitions(spark, dest):
    warehouse = Warehouse(spark, dest)
    initial_rows = [
        ("k", "B0001", 1),
        ("k", "B0002", 2),
        (None, "B0002", 3),
        ("gone", "B0003", 4),
    ]
    draft = warehouse.draft()
    draft.replace("t", table(spark, *initial_rows), by_cycle=True)
    unaffected_files = set(draft.read("t", ["B0001"]).inputFiles())
    draft.publish()

    draft = warehouse.draft()
    updates_df = table(spark, (None, "B0002", 30), ("new", "B0004", 5))
    changes = draft.changes(
        updates_df.union(table(spark, ("gone", "B0003", 0))), ["key", "batch_id"], ["t"]
    )
    draft.upsert("t", updates_df, changes)
    draft.publish()

    current_df = warehouse.read("t")
    assert to_multiset(current_df) == to_multiset(
        [*initial_rows[:2], (None, "B0002", 30), ("new", "B0004", 5)]
    )
    assert unaffected_files and unaffected_files <= set(current_df.inputFiles())
    assert "PartitionFilters: [isnotnull(batch_id" in get_physical_plan(
        current_df.filter("batch_id = 'B0001'")
    )
    assert to_multiset(warehouse.release(1).read("t")) == to_multiset(initial_rows)


def test_expired_folders_are_listed_but_not_deleted(spark, dest):
    warehouse = Warehouse(spark, dest)
    written_folders = []
    for _ in range(3):
        draft = warehouse.draft()
        draft.replace("t", spark.range(1))
        draft.publish()
        written_folders.append(f"{dest}/data/t/write_id={draft.write_id}")
    assert warehouse.expired_folders(keep_releases=2) == written_folders[:1]
    assert all(Path(folder).is_dir() for folder in written_folders)


@pytest.mark.parametrize("by_cycle", [True, False])
def test_appends_compact_small_folders_without_rewriting_large_folder(
    spark, dest, by_cycle
):
    warehouse = Warehouse(spark, dest)
    bounds = [0, *range(100_000, 100_051)]
    for start, end in zip(bounds, bounds[1:]):
        with warehouse.publishing() as draft:
            appended_df = draft.append(
                "a",
                spark.range(start, end, 1, 1).selectExpr("id", "'B0001' AS batch_id"),
                by_cycle,
            )
        assert len(draft.folders("a")) <= MAX_FOLDERS
    assert appended_df.count() == 1
    assert set(warehouse.release(1).folders("a")) < set(draft.folders("a"))
    assert warehouse.read("a").selectExpr("count(*)", "count(DISTINCT id)").first() == (
        bounds[-1],
        bounds[-1],
    )
