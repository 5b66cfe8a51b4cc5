from __future__ import annotations

import shutil
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starkeep import Source
from starkeep.session import run_concurrently
from starkeep.sources import scratch
from starkeep.sources.files import HadoopFolder
from starkeep.sources.table import Table
from tests.support import assert_rows, table, write_rows


@pytest.fixture
def stored(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), "id long")


def test_unwritten_table_is_empty_if_schema_is_declared(spark, stored):
    assert stored.read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, stored.path).read()


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, stored):
    initial_df = stored.replace(spark.range(2))
    stored.replace(
        initial_df.select((F.col("id") + 10).alias("id")), "second", {"why": "test"}
    )
    assert_rows(stored.read(), [(10,), (11,)])
    assert_rows(initial_df, [(0,), (1,)])
    assert_rows(stored.read(1), [(0,), (1,)])
    assert (stored.state().label, stored.state().notes) == ("second", {"why": "test"})


def test_failed_write_is_not_visible_to_readers(spark, stored):
    stored.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        stored.replace(failing_df)
    assert_rows(stored.read(), [(0,), (1,)])


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, stored):
    Table(spark, stored.path).replace(spark.range(1))
    with pytest.raises(RuntimeError, match="another writer"):
        stored.replace(spark.range(5))
    assert_rows(stored.read(), [(0,)])


def test_append_is_idempotent_per_label(spark, stored):
    stored.append(spark.range(1), "monday")
    assert_rows(stored.append(spark.range(5, 6), "monday"), [(0,)])
    stored.append(spark.range(1), "tuesday")
    assert_rows(stored.read(), [(0,), (0,)])


def test_compaction_preserves_rows_and_latest_label(spark, stored):
    stored.compact()
    for day in range(4):
        stored.append(spark.range(day, day + 1), f"day-{day}")
    stored.compact()
    stored.append(spark.range(3, 4), "day-3")
    assert len(stored.state().parts) == 2
    assert_rows(stored.read(), [(0,), (1,), (2,), (3,)])


def test_changes_are_applied_in_order_until_compacted(spark, tmp_path):
    def apply_change(deleted_ids, inserted_rows):
        inserts_df = table(spark, "id long, name string", inserted_rows)
        target.change(table(spark, "id long", zip(deleted_ids)), inserts_df, ["id"])
        return target.read()

    target = Table(spark, str(tmp_path), "id long, name string")
    assert_rows(apply_change([9], [(1, "a"), (2, "b")]), [(1, "a"), (2, "b")])
    assert_rows(apply_change([1], [(1, "c"), (3, "d")]), [(1, "c"), (2, "b"), (3, "d")])
    assert_rows(apply_change([2, 3], []), [(1, "c")])
    assert_rows(apply_change([1], [(1, "e"), (2, "f")]), [(1, "e"), (2, "f")])
    assert target.unused_folders() == []
    target.compact()
    assert_rows(target.read(), [(1, "e"), (2, "f")])
    assert_rows(target.read(3), [(1, "c")])
    assert len(target.unused_folders()) == 4


def test_notes_persist_across_writes(spark, stored):
    stored.replace(spark.range(1), notes={"kept": 1, "changed": 1})
    stored.append(spark.range(1), "more")
    stored.replace(spark.range(1), notes={"changed": 2})
    assert stored.state().notes == {"kept": 1, "changed": 2}


def test_partition_overwrite_preserves_other_partitions(spark, stored):
    stored.replace_parts([], spark.range(6), F.col("id") % 3)
    parts_before = stored.state().parts
    stored.replace_parts(["1", "2"], spark.range(7, 8), F.col("id") % 3)
    assert_rows(stored.read(), [(0,), (3,), (7,)])
    assert stored.state().parts.keys() == {"0", "1"}
    assert stored.state().parts["0"] == parts_before["0"]


def test_overwriting_unlisted_partition_raises(spark, stored):
    stored.replace_parts([], spark.range(2), F.col("id") % 2)
    with pytest.raises(ValueError, match="to be kept: 0"):
        stored.replace_parts(["1"], spark.range(2, 4), F.col("id") % 2)
    assert_rows(stored.read(), [(0,), (1,)])


def test_external_files_are_never_modified(spark, stored, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    files_before = {path: path.read_bytes() for path in (tmp_path / "given").iterdir()}
    stored.adopt(str(tmp_path / "given"))
    stored.append(spark.range(2, 3), "more")
    assert_rows(stored.read(), [(0,), (1,), (2,)])
    stored.replace(spark.range(0))
    assert {
        path: path.read_bytes() for path in (tmp_path / "given").iterdir()
    } == files_before


def test_copied_table_reads_its_own_files(spark, stored, tmp_path):
    stored.replace(spark.range(2))
    copy_df = Table(spark, str(shutil.copytree(stored.path, tmp_path / "copy"))).read()
    assert_rows(copy_df, [(0,), (1,)])
    assert all("/copy/" in path for path in copy_df.inputFiles())


def test_unused_folders_are_listed_but_not_removed(spark, stored):
    replaced_dir = Path(
        urlparse(stored.replace(spark.range(2)).inputFiles()[0]).path
    ).parent
    stored.replace_parts(["all"], spark.range(2), F.col("id"))
    stored.replace_parts(["1"], spark.range(1, 2), F.col("id"))
    assert stored.unused_folders() == [str(replaced_dir)]
    assert stored.read(1).count() == 2


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create_text("note", "żółć")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "other")
    assert folder.read_text("note") == "żółć"


def test_source_reads_folders_catalogs_and_overrides(spark, tmp_path):
    write_rows(tmp_path / "src_categories.parquet", "src_categories", [(1, "Tea")])
    assert_rows(Source(spark, str(tmp_path))["src_categories"], [(1, "Tea")])

    wide_df = table(
        spark, "extra int, category_name string, category_id int", [(0, "Jam", 2)]
    )
    wide_df.createOrReplaceGlobalTempView("src_categories")
    catalog = Source(spark, "catalog:global_temp")
    assert_rows(catalog["src_categories"], [(2, "Jam")])
    assert catalog["src_categories"].dtypes[0] == ("category_id", "bigint")

    overridden = catalog.with_tables(
        src_categories=str(tmp_path / "src_categories.parquet")
    )
    assert_rows(overridden["src_categories"], [(1, "Tea")])


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Source(spark, str(tmp_path))["src_orders"]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    files = scratch.materialize(spark.range(3), "test").inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_scratch_scope_removes_only_tables_created_inside_it(spark):
    def materialize_range():
        return scratch.materialize(spark.range(3), "test")

    unscoped_df = materialize_range()
    with scratch.scratch_scope(spark):
        scoped_dfs = [materialize_range(), *run_concurrently(spark, materialize_range)]
        files = [
            Path(urlparse(uri).path) for df in scoped_dfs for uri in df.inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert unscoped_df.count() == materialize_range().count() == 3


def make_session_without_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))


def test_local_session_creates_default_checkpoint_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    scratch.get_checkpoint_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
