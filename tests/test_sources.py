"""Test CSV ingestion, table storage, scratch space and configuration."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptrail.functions.clock import DAY
from shoptrail.schemas import USER_BROWSING, VIEWS
from shoptrail.sources.csv_files import land_csv_files, read_feed_csv
from shoptrail.sources.filesystem import Folder
from shoptrail.sources.scratch import (
    Scratch,
    checkpoint,
    release_scratch,
    get_shared_root,
)
from shoptrail.sources.tables import BATCH_PREFIX, UNDATED_PARTITION
from tests.helpers import CSV_LINE_SCHEMA, collect_multiset, make_df, collect_tuples
from tests.samples import T0


def test_csv_reader_tolerates_malformed_lines(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    records = {
        "u1,s1,1653901762,page1": ("u1", "s1", 1653901762, "page1"),
        "u1,S1,abc,page2": ("u1", "S1", None, "page2"),
        ",s1,-7,page3": (None, "s1", -7, "page3"),
        "u1,s1,1653901762.5,page4": ("u1", "s1", None, "page4"),
        "u2,s2,+7": ("u2", "s2", 7, None),
        "u3,s3,7,page5,extra": ("u3", "s3", 7, "page5"),
        '"u4,x","","7",page6': ("u4,x", None, 7, "page6"),
        " u5,s5, 1653901762 ,page7 ": (" u5", "s5", None, "page7 "),
        "uid,sid,ts,pg": ("uid", "sid", None, "pg"),
    }
    path = tmp_path / "views.csv"
    path.write_text("\n".join(["", "uid,sid,ts,pg", "  ", *records, ""]))
    assert collect_tuples(read_feed_csv(spark, str(path), VIEWS)) == list(
        records.values()
    )


def test_large_csv_is_split_into_part_files_without_data_loss(spark, tmp_path):
    lines = [*[""] * 7, "header", *(f"u1,s1,{time},page1" for time in range(30))]
    rows = [
        ("long.csv", line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    land_csv_files(
        make_df(spark, rows, CSV_LINE_SCHEMA), str(tmp_path), lines_per_part=5
    )
    assert len(list(tmp_path.glob("*/*/part-*"))) == 8
    timestamps_df = read_feed_csv(spark, str(tmp_path), VIEWS).select("epoch_s")
    assert sorted(collect_tuples(timestamps_df)) == list(zip(range(30)))


def make_views_at(spark, *timestamps):
    return make_df(
        spark, [("U1", "S1", ts, "PAGE1") for ts in timestamps], USER_BROWSING.schema
    )


def count_timestamps(df) -> Counter:
    return Counter(row[2] for row in collect_tuples(df))


def test_table_is_partitioned_by_utc_day_with_one_partition_for_invalid_timestamps(
    spark, warehouse
):
    table = warehouse.table(USER_BROWSING)
    timestamps = [T0 - 1, T0, T0 + DAY - 1, None, -5, 2**33]
    table.append(make_views_at(spark, *timestamps))
    partitions = [folder.rpartition("=")[2] for folder in table.folders()]
    assert partitions == [UNDATED_PARTITION, "2025-05-04", "2025-05-05"]
    assert count_timestamps(table.read()) == Counter(timestamps)
    assert count_timestamps(table.read_for(make_views_at(spark, T0 + 5))) == Counter(
        [T0, T0 + DAY - 1]
    )


def test_partition_overwrite_can_empty_a_partition_and_preserves_snapshots(
    spark, warehouse
):
    table = warehouse.table(USER_BROWSING)
    table.append(make_views_at(spark, T0, T0 + DAY, T0 + 2 * DAY))
    snapshot_df = table.read()
    table.replace_parts({"2025-05-05", "2025-05-06"}, make_views_at(spark, T0 + 1))
    assert count_timestamps(table.read()) == Counter([T0 + 1, T0 + 2 * DAY])
    assert count_timestamps(snapshot_df) == Counter([T0, T0 + DAY, T0 + 2 * DAY])


def test_append_is_idempotent_per_run_id(spark, warehouse):
    table = warehouse.table(USER_BROWSING)
    for run_number in range(1, 6):
        for _ in range(2):
            table.append(
                make_views_at(spark, T0 + run_number), run_id=f"run {run_number}"
            )
        assert table.version() == run_number
    assert count_timestamps(table.read()) == Counter(range(T0 + 1, T0 + 6))
    assert count_timestamps(table.read(run_id="run 2")) == Counter([T0 + 2])


def test_run_ids_retain_only_latest_streaming_batch(spark, warehouse):
    table = warehouse.table(USER_BROWSING)
    for run_id in ("a load", f"{BATCH_PREFIX}0", f"{BATCH_PREFIX}1", None):
        table.overwrite(make_views_at(spark, T0), run_id)
    assert table.runs() == {"a load", f"{BATCH_PREFIX}1"}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(USER_BROWSING)
    table.append(make_views_at(spark, T0))
    failing_df = table.read().withColumn(
        "page", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(failing_df, "failing")
    assert table.runs() == set()
    assert collect_multiset(table.read()) == collect_multiset(make_views_at(spark, T0))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="user_browsing"):
        warehouse.read(USER_BROWSING)


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_uses_shared_root_and_deletes_only_its_own_files(spark):
    root = Path(get_shared_root(spark).removeprefix("file:"))
    with Scratch(spark) as outer_scratch:
        outer_df = outer_scratch.stage(spark.range(3), "spared")
        with Scratch(spark) as inner_scratch:
            uri = inner_scratch.stage(spark.range(3), "rows").inputFiles()[0]
            staged_path = Path(uri.removeprefix("file:"))
            assert (
                staged_path.exists() and root.resolve() in staged_path.resolve().parents
            )
        assert not staged_path.exists()
        assert outer_df.count() == 3


def test_release_scratch_deletes_checkpoints(spark):
    release_scratch()
    assert checkpoint(spark.range(3)).count() == 3
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    release_scratch()
    assert len(checkpoints_before - set(checkpoint_dir.iterdir())) == 1


def test_scratch_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    conf = {"spark.checkpoint.dir": "hdfs:///work"}
    assert (
        get_shared_root(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///work"
    )


# Dummy endpoints and credentials for testing.
ENVIRONMENT = {
    "SHOPTRAIL_S3_ENDPOINT": "https://store.example",
    "SHOPTRAIL_S3_ACCESS_KEY": "made-up-key",
    "SHOPTRAIL_S3_SECRET_KEY": "made-up-secret",
    "SHOPTRAIL_DB_URL": "jdbc:postgresql://db.example/shop",
    "SHOPTRAIL_DB_PASSWORD": "made-up-secret",
    "SHOPTRAIL_DB_CONNECTIONS": "3",
}


def test_new_spark_context_loads_s3_config_from_environment():
    script = (
        "from shoptrail.session import build_session\n"
        "context = build_session().sparkContext\n"
        "print(context.getConf().get('spark.hadoop.fs.s3a.endpoint'))\n"
        "print(context._jsc.hadoopConfiguration().get('fs.s3a.access.key'))"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        env=os.environ | ENVIRONMENT,
        timeout=300,
    )
    assert stdout.split()[-2:] == [b"https://store.example", b"made-up-key"]
