from pathlib import Path
from types import SimpleNamespace

import pytest

from cratebook.files import Files
from cratebook.sinks.batches import BatchLog, UpsertTable
from cratebook.sinks.buckets import key_bucket
from cratebook.sinks.catalog import ExternalTable
from cratebook.sinks.folders import (
    COMMIT_MARKER,
    BACKUP_DIR,
    STAGING_DIR,
    replace_folder,
)
from cratebook.workspace import (
    CHECKPOINT_DIR_KEY,
    cleanup_scratch_tables,
    materialize,
    get_shared_dir,
)
from tests.support.compare import assert_rows_equal, collect_rows


def test_replace_folder_can_overwrite_its_own_input_and_keeps_backup(spark, tmp_path):
    original_df = replace_folder(spark.range(2), f"{tmp_path}/table")
    assert_rows_equal(
        replace_folder(original_df.selectExpr("id + 10 AS id"), f"{tmp_path}/table"),
        [(10,), (11,)],
    )
    [backup_path] = Path(tmp_path, BACKUP_DIR, "table").iterdir()
    assert_rows_equal(spark.read.parquet(str(backup_path)), [(0,), (1,)])


def test_replace_folder_rolls_back_when_moving_staged_data_fails(
    spark, tmp_path, monkeypatch
):
    replace_folder(spark.range(1), f"{tmp_path}/table")
    original_move = Files.move

    def fail_staged_move(fs: Files, source: str, target: str) -> None:
        if STAGING_DIR in source:
            raise OSError("quota exceeded")
        original_move(fs, source, target)

    monkeypatch.setattr(Files, "move", fail_staged_move)
    with pytest.raises(OSError, match="quota"):
        replace_folder(spark.range(5), f"{tmp_path}/table")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/table"), [(0,)])


def test_external_table_location_supports_spaces_and_quotes(spark, tmp_path, schema):
    table = ExternalTable(spark, schema, "odd")
    for row_count, location in enumerate(
        [f"{tmp_path}/it's here", f"{tmp_path}/100% there"], start=1
    ):
        table.serve(location, replace_folder(spark.range(row_count), location).schema)
        assert table.read().count() == row_count


@pytest.mark.parametrize("highest_key", [10**7, 10**12, 2**63 - 1])
def test_sequential_keys_map_to_small_buckets_at_any_scale(spark, highest_key):
    keys_df = spark.range(100_000).selectExpr(f"id * {highest_key // 100_000} AS key")
    bucket_sizes = [
        count for _, count in collect_rows(keys_df.groupBy(key_bucket("key")).count())
    ]
    assert len(bucket_sizes) < 1000
    assert max(bucket_sizes) / sum(bucket_sizes) < 0.04


def test_batch_log_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(0, spark.range(1))
    log.append(0, spark.range(1))
    log.append(1, spark.range(5, 9))
    max(tmp_path.glob(f"*/{COMMIT_MARKER}")).unlink()
    assert_rows_equal(log.read(), [(0,)])

    log.append(1, spark.range(1, 2))
    assert_rows_equal(log.read(), [(0,), (1,)])
    assert_rows_equal(log.read(before=1), [(0,)])


def test_batch_log_ignores_unrelated_files(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(0, spark.range(1))
    (tmp_path / "notes.txt").touch()
    assert_rows_equal(log.read(), [(0,)])


def test_upsert_replaces_matched_rows_and_keeps_unmatched_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])
    table.upsert(
        0, spark.sql("VALUES ('a', 1), (NULL, 2), ('c', 3) AS rows(key, value)")
    )
    table.upsert(1, spark.sql("VALUES ('a', NULL), (NULL, 5) AS rows(key, value)"))
    assert_rows_equal(table.read(), [("a", None), (None, 5), ("c", 3)])


def test_scratch_tables_use_shared_dir_and_cleanup_preserves_other_runs(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    scratch_dir = Path(
        materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
    ).parent
    other_run_dir = scratch_dir.with_name("of-another-run")
    other_run_dir.mkdir()

    cleanup_scratch_tables(spark)
    assert shared_dir in scratch_dir.parents
    assert other_run_dir.exists() and not scratch_dir.exists()


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
