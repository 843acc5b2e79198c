"""Tests that publishing is atomic and never modifies files written by earlier runs."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starwright.operators.concurrency import run_concurrently
from starwright.operators.sizing import local_table
from starwright.sources.files import read_text
from starwright.sources.scratch import Scratch, materialize, scratch_scope
from starwright.sources.store import (
    JSON_RECORDS,
    TableLayout,
    NotPublishedError,
    compact,
    open_snapshot,
    publish,
)
from tests.support import rows_of, list_scratch_folders


def test_rerun_replaces_table_and_keeps_open_snapshot_readable(spark, location):
    with publish(spark, location) as publication:
        publication.replace_tables({"a": spark.range(3), "b": spark.range(1)})
    previous = open_snapshot(spark, location)
    with publish(spark, location) as publication:
        publication.replace_table("a", spark.range(2))

    latest = open_snapshot(spark, location)
    assert [
        latest.read("a").count(),
        latest.read("b").count(),
        previous.read("a").count(),
    ] == [2, 1, 3]
    assert latest.unused_paths() == previous.paths("a")


def test_interrupted_run_publishes_nothing(spark, location):
    with publish(spark, location) as publication:
        publication.replace_table("a", spark.range(3))
    with pytest.raises(InterruptedError), publish(spark, location) as publication:
        publication.replace_tables({"a": spark.range(9), "b": spark.range(9)})
        raise InterruptedError

    latest = open_snapshot(spark, location)
    assert latest.read("a").count() == 3
    assert (
        latest.unused_paths() == []
    ), "a run that may still be writing must not be offered for removal"
    with pytest.raises(NotPublishedError):
        latest.read("b")


def test_write_conflict_rejects_later_commit(spark, location):
    with pytest.raises(FileExistsError), publish(spark, location) as slow_writer:
        slow_writer.replace_table("a", spark.range(1))
        with publish(spark, location) as fast_writer:
            fast_writer.replace_table("a", spark.range(2))
    assert open_snapshot(spark, location).read("a").count() == 2


def test_withdraw_removes_tables_documents_and_notes(spark, location):
    with publish(spark, location) as publication:
        publication.replace_table("a", spark.range(1))
        publication.write_document("report.md", "Grüße")
        publication.notes["batch"] = 4
    assert (
        read_text(spark, open_snapshot(spark, location).document_path("report.md"))
        == "Grüße"
    )
    with publish(spark, location) as publication:
        publication.withdraw("a", "report.md", "batch", "never published")
    latest = open_snapshot(spark, location)
    assert (latest.version, latest.tables, latest.documents, latest.notes) == (
        2,
        {},
        {},
        {},
    )


def test_revised_rows_supersede_originals_before_and_after_compaction(spark, tmp_path):
    location = f"file://{tmp_path}/with space/run=7"
    layout = TableLayout(partition_by=["part"])

    def make_df(*rows):
        return local_table(spark, rows, "id long, part int")

    with publish(spark, location) as publication:
        publication.replace_table("a", make_df((1, 0), (2, 0), (3, 1)), layout)
    original_files = set(open_snapshot(spark, location).read("a").inputFiles())
    with publish(spark, location) as publication:
        publication.revise_rows("a", spark.range(1, 3), make_df((1, 5)), layout)
        publication.revise_rows("a", spark.range(1, 2), make_df((1, 6)), layout)
        publication.append_rows("a", make_df((2, 7)), layout)

    revised = open_snapshot(spark, location)
    assert rows_of(revised.read("a")) == [(1, 6), (2, 7), (3, 1)]
    assert original_files <= set(revised.read("a").inputFiles())
    compacted = compact(spark, location)
    assert rows_of(compacted.read("a")) == rows_of(revised.read("a"))
    assert (
        list(compacted.tables),
        len(compacted.paths("a")),
        len(compacted.unused_paths()),
    ) == (["a"], 2, 6)
    assert original_files & set(compacted.read("a").inputFiles()) == {
        file for file in original_files if "/part=1/" in file
    }


def test_compaction_rewrites_only_changed_partitions(spark, location):
    layout = TableLayout(partition_by=["part", "side"])
    special_chars = "a/b %41+:"

    def make_df(*rows):
        return local_table(spark, rows, "id long, part string").withColumn(
            "side", F.lit(0)
        )

    def revise_and_compact(deleted_ids, *rows):
        with publish(spark, location) as publication:
            publication.revise_rows(
                "a",
                local_table(spark, zip(deleted_ids), "id long"),
                make_df(*rows),
                layout,
            )
        return compact(spark, location)

    with publish(spark, location) as publication:
        publication.replace_table(
            "a",
            make_df(
                (1, "quiet"),
                (2, special_chars),
                (3, special_chars),
                (4, None),
                (5, "grows"),
            ),
            layout,
        )
    original_files = set(publication.current.read("a").inputFiles())
    compacted = revise_and_compact([2, 4], (6, "grows"), (7, "new"))
    assert rows_of(compacted.read("a"), "id", "part") == [
        (1, "quiet"),
        (3, special_chars),
        (5, "grows"),
        (6, "grows"),
        (7, "new"),
    ]
    assert original_files & set(compacted.read("a").inputFiles()) == {
        file for file in original_files if "part=quiet" in file
    }
    assert not any(
        f"{path}/".startswith(f"{unused}/")
        for path in compacted.paths("a")
        for unused in compacted.unused_paths()
    )
    assert (
        compact(spark, location).paths("a")
        == revise_and_compact([99]).paths("a")
        == compacted.paths("a")
    )

    assert rows_of(revise_and_compact([1, 7]).read("a"), "id") == [(3,), (5,), (6,)]
    assert revise_and_compact([3, 5, 6]).read("a").isEmpty()


def test_split_creates_empty_table_for_route_without_rows(spark, location):
    with publish(spark, location) as publication:
        publication.split_into_tables(
            spark.range(2), F.lit("a"), {"a": ["id"], "b": ["id"]}
        )
    assert [rows_of(open_snapshot(spark, location).read(name)) for name in "ab"] == [
        [(0,), (1,)],
        [],
    ]


def test_json_records_preserve_nulls_decimal_precision_and_microseconds(
    spark, location
):
    row = (
        None,
        "",
        Decimal("123456789012345678.91"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    )
    df = local_table(
        spark,
        [row],
        "none string, empty string, amount decimal(20,2), day date, time timestamp_ntz",
    )
    with publish(spark, location) as publication:
        publication.replace_table("a", df, JSON_RECORDS)

    snapshot = open_snapshot(spark, location)
    (file,) = Path(snapshot.paths("a")[0]).glob("*.json")
    record = json.loads(file.read_text(), parse_float=Decimal)
    assert list(record.values()) == [
        *row[:3],
        "2024-02-29",
        "2024-03-10T02:30:00.000001",
    ]
    assert rows_of(snapshot.read("a")) == [row]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark).materialize(spark.range(2))
    with Scratch(spark) as scratch:
        file = (
            scratch.materialize(spark.range(2)).inputFiles()[0].removeprefix("file://")
        )
        assert Path(file).exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert file.startswith(checkpoint_dir.removeprefix("file:"))
    assert not Path(file).exists()
    assert retained_df.count() == 2


def test_scratch_scope_cleans_up_materialized_data_on_exit(spark):
    scratch_before = list_scratch_folders(spark)
    with scratch_scope(spark):
        assert run_concurrently(
            spark, [lambda: materialize(spark.range(2)).count()]
        ) == [2]
    assert list_scratch_folders(spark) == scratch_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(sparkContext=context, conf={}))
