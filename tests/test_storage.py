"""Test date-partitioned Parquet tables, snapshots, managed directories and the shared checkpoint directory."""

import math
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from shopmetrics import workspace
from shopmetrics.sources import files
from shopmetrics.sources.parquet import (
    DatedTable,
    parquet_overwrite,
    parquet_scan,
    parquet_snapshot,
)
from tests.support import to_sorted_rows, get_parquet_mtimes, make_df_from_tuples

MONDAY, TUESDAY, WEDNESDAY = (date(2020, 4, day) for day in (6, 7, 8))
SCHEMA_DDL = "amount int, day date"


@pytest.fixture
def dated(spark, tmp_path):
    table = DatedTable(
        spark, f"{tmp_path}/table", StructType.fromDDL(SCHEMA_DDL), "day"
    )
    table.overwrite(
        make_df_from_tuples(
            spark, [(1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)], SCHEMA_DDL
        )
    )
    return table


def test_replace_dates_overwrites_or_clears_only_listed_partitions(spark, dated):
    monday_mtimes = get_parquet_mtimes(f"{dated.path}/day={MONDAY}")
    dated.replace_dates(
        make_df_from_tuples(spark, [(20, TUESDAY)], SCHEMA_DDL), [TUESDAY, WEDNESDAY]
    )
    assert to_sorted_rows(dated.read()) == [(1, MONDAY), (20, TUESDAY)]
    assert get_parquet_mtimes(f"{dated.path}/day={MONDAY}") == monday_mtimes


def test_overwrite_drops_all_existing_partitions(spark, dated):
    dated.overwrite(make_df_from_tuples(spark, [(20, TUESDAY)], SCHEMA_DDL))
    assert dated.dates() == [TUESDAY]


def test_overwrite_rejects_paths_with_unrelated_files(spark, dated, tmp_path):
    notes_path = tmp_path / "home" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        replace(dated, path=str(notes_path.parent)).overwrite(dated.read())
    for path in (notes_path, notes_path.parent, dated.path):
        with pytest.raises(ValueError, match="was not replaced"):
            parquet_overwrite(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_read_dates_scans_only_requested_partitions(dated):
    df = dated.read_dates([TUESDAY, date(2000, 1, 1)])
    assert to_sorted_rows(df) == [(2, TUESDAY)]
    assert all(f"day={TUESDAY}" in path for path in df.inputFiles())


def test_require_rejects_missing_table_or_wrong_partition_column(
    spark, tmp_path, dated
):
    with pytest.raises(FileNotFoundError):
        DatedTable(spark, f"{tmp_path}/typo", dated.schema, "day").require()
    with pytest.raises(ValueError, match="not partitioned by"):
        DatedTable(spark, dated.path, dated.schema, "other_day").require()


def test_snapshot_is_named_by_row_count_and_overwritten_on_rerun(spark, tmp_path):
    for start in (0, 10):
        path, row_count = parquet_snapshot(
            spark.range(start, start + 3), f"{tmp_path}/april"
        )
    assert (row_count, to_sorted_rows(parquet_scan(spark, path))) == (
        3,
        [(10,), (11,), (12,)],
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["april-cleaned-3.parquet"]


def test_discard_deletes_only_folders_created_by_current_run(spark, tmp_path):
    (tmp_path / "found").mkdir()
    managed_folders = files.ManagedFolders(spark)
    managed_folders.create(f"{tmp_path}/found")
    managed_folders.create(f"{tmp_path}/made")
    managed_folders.discard()
    assert files.list_entries(spark, str(tmp_path)) == ["found"]


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(workspace.new_scratch_path(spark, "job")).parent == checkpoint_dir


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
