"""Tests for atomic table commits and for the location and cleanup of shared scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, rows
from tillbook.sources.scratch import (
    materialize,
    release,
    replace,
    shared_folder,
    staged,
)
from tillbook.sources.store import Store

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
ROWS = [("a", 1, JAN), ("b", 2, FEB), ("c", 3, None)]


@pytest.fixture
def frame(spark):
    return lambda records: spark.createDataFrame(
        records, "key string, amount long, month date"
    )


@pytest.fixture
def store(spark, tmp_path, frame):
    seeded_store = Store(spark, tmp_path)
    seeded_store.replace("totals", frame(ROWS), partition_by="month")
    seeded_store.commit(batch=1)
    return seeded_store


def test_changes_are_invisible_until_committed(spark, tmp_path, store, frame):
    store.replace("totals", frame([]), partition_by="month")
    store.append("log", frame(ROWS))
    before_commit = Store(spark, tmp_path)
    store.commit(batch=2)

    assert "log" not in before_commit and before_commit.marks == {"batch": 1}
    assert_same_rows(rows(before_commit.read("totals")), ROWS)
    after_commit = Store(spark, tmp_path)
    assert (after_commit.read("totals").count(), after_commit.read("log").count()) == (
        0,
        3,
    )
    assert set(after_commit.superseded_folders()) == set(
        map(str, (tmp_path / "totals").iterdir())
    )


def test_conflicting_commit_from_concurrent_writer_fails(spark, tmp_path, store):
    concurrent_writer = Store(spark, tmp_path)
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()


def test_store_loads_latest_commit(spark, tmp_path, store):
    for batch in range(2, 20):
        store.commit(batch=batch)
        assert Store(spark, tmp_path).marks == {"batch": batch}


@pytest.mark.parametrize("partition_by", ["month", None])
def test_compaction_merges_files_when_partition_exceeds_max_folders(
    store, frame, partition_by
):
    records = [ROWS[0], *[ROWS[1]] * 3]
    for row in records:
        store.append("log", frame([row]).repartition(1), partition_by)
    store.compact("log", partition_by, max_folders=4)
    assert len(store.read("log").inputFiles()) == 4

    store.compact("log", partition_by, max_folders=2)
    assert len(store.read("log").inputFiles()) == (2 if partition_by else 1)
    assert_same_rows(rows(store.read("log")), records)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )
    with staged(spark, spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and list(checkpoint_dir.glob("*/staged-*"))
    assert not list(checkpoint_dir.glob("*/staged-*"))


def test_iterative_replace_keeps_one_copy_and_preserves_input_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    df = input_df = spark.read.parquet(str(tmp_path / "input"))
    for _ in range(3):
        df = replace(df, df.withColumn("id", col("id") + 1), "loop")
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    assert len(list(shared_dir.glob("*/loop-*"))) == 1 and sorted(rows(df)) == [
        (3,),
        (4,),
        (5,),
    ]
    release(df, input_df)
    assert not list(shared_dir.glob("*/loop-*")) and input_df.count() == 3


def test_materialize_resolves_shared_folder_on_every_call(spark, tmp_path, monkeypatch):
    materialize(spark.range(3), "earlier")
    monkeypatch.setattr(
        "tillbook.sources.scratch.shared_folder", lambda session: str(tmp_path)
    )
    assert str(tmp_path) in materialize(spark.range(3), "later").inputFiles()[0]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
