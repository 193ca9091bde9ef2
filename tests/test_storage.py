from __future__ import annotations

import pytest

from tests.support import sort_rows
from tillhouse.storage.folders import ProgressMarker, Folder
from tillhouse.storage.scratch import Scratch, materialize
from tillhouse.storage.tables import (
    AppendTable,
    LogTable,
    PartitionedTable,
    SnapshotTable,
)

SCHEMA = {"name": "string", "amount": "bigint"}


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


def make_single_row_df(spark, name: str | None, amount: int):
    return spark.sql(
        "SELECT string(:name) AS name, :amount AS amount",
        {"name": name, "amount": amount},
    )


def test_append_is_idempotent_per_commit_number(spark, folder):
    table = AppendTable(folder, SCHEMA)
    assert table.append(make_single_row_df(spark, "a", 1), 0) and table.append(
        make_single_row_df(spark, "b", 2), 1
    )
    assert not table.append(make_single_row_df(spark, "b", 2), 1) and not table.append(
        make_single_row_df(spark, "c", 3).limit(0)
    )
    assert sort_rows(table.read()) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_no_partial_files(spark, folder, tmp_path):
    df = spark.range(8, numPartitions=1).selectExpr(
        "'a' AS name", "IF(id < 7, id, raise_error('torn')) AS amount"
    )
    with pytest.raises(Exception, match="torn"):
        AppendTable(folder, SCHEMA).append(df)
    assert not list(tmp_path.rglob("*.parquet"))


def test_snapshot_table_expires_only_its_own_old_versions(spark, folder):
    SnapshotTable(folder, SCHEMA).replace(make_single_row_df(spark, "earlier run", 0))
    table = SnapshotTable(folder, SCHEMA)
    for amount in range(7):
        table.replace(make_single_row_df(spark, "this run", amount))
    assert sort_rows(table.read()) == [("this run", 6)]
    assert table.commits() == [1, 4, 5, 6, 7, 8]


def test_partitioned_table_add_is_idempotent_and_expires_old_versions(spark, folder):
    table = PartitionedTable(folder, SCHEMA, "length(name)")
    for commit_no, name in enumerate([None, "a", "bb", "c", "a", "a"]):
        table.add(
            table.parts_of(make_single_row_df(spark, name, 1)),
            make_single_row_df(spark, name, 10**commit_no),
            ["name"],
            commit_no,
        )
    table.add([1], make_single_row_df(spark, "a", 7), ["name"], 5)
    reopened_table = PartitionedTable(folder, SCHEMA, "length(name)")
    assert sort_rows(reopened_table.read()) == [
        (None, 1),
        ("a", 110_010),
        ("bb", 100),
        ("c", 1000),
    ]
    assert sort_rows(reopened_table.read([1], before=5)) == [("a", 10_010), ("c", 1000)]
    assert table.commits() == [0, 2, 4, 5]


def test_replacing_partition_with_empty_df_clears_it(spark, folder):
    table = PartitionedTable(folder, SCHEMA, "length(name)")
    table.replace(
        [1, 2],
        make_single_row_df(spark, "a", 1).union(make_single_row_df(spark, "bb", 2)),
        0,
    )
    table.replace([1], make_single_row_df(spark, "a", 1).limit(0), 1)
    assert sort_rows(PartitionedTable(folder, SCHEMA, "length(name)").read()) == [
        ("bb", 2)
    ]


def test_log_table_sees_commits_from_other_writers_without_relisting(
    spark, folder, monkeypatch
):
    reader = LogTable(folder, SCHEMA)
    writer = LogTable(folder, SCHEMA)
    writer.append(make_single_row_df(spark, "a", 1))
    assert reader.commits() == [1]
    monkeypatch.delattr(Folder, "names")
    writer.append(make_single_row_df(spark, "b", 2))
    assert sort_rows(reader.read()) == [("a", 1), ("b", 2)]


def test_progress_marker_retains_highest_counters(folder):
    assert ProgressMarker(folder).get() is None
    ProgressMarker(folder).set(8, 3)
    reopened_marker = ProgressMarker(folder)
    for counter in (9, 10):
        reopened_marker.set(counter, 0)
    assert ProgressMarker(folder).get() == (10, 0) and len(folder.names()) == 2


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with Scratch(spark) as scratch:
        files = scratch.keep(spark.range(3)).inputFiles()
    assert all(
        checkpoint_dir in file and not Folder(spark, file).exists() for file in files
    )
