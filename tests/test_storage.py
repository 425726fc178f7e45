from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from starmart.operators.dedup import KeyViolationError
from starmart.session import run_concurrently
from starmart.storage import scratch
from starmart.storage.files import Location
from starmart.storage.layout import compact, estimate_lookup_cost
from starmart.storage.tables import (
    ForeignTableError,
    PartitionedTable,
    SchemaMismatchError,
    Table,
)
from starmart.storage.upserts import upsert, upsert_unique
from tests.support import (
    Stopped,
    assert_rows,
    make_df,
    local_path,
    get_physical_plan,
    session_settings,
)

SCHEMA = "k int, v string, p string"
STORED_ROWS = [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")]


@pytest.fixture
def partitioned(warehouse) -> PartitionedTable:
    return warehouse.gold.partitioned_table("rows", {"p": "string"})


@pytest.fixture(params=["whole", "partitioned"])
def table(request, warehouse, partitioned) -> Table:
    return (
        partitioned if request.param == "partitioned" else warehouse.gold.table("rows")
    )


def list_data_files(table: Table) -> set[Path]:
    return set(local_path(table.folder).rglob("*.parquet"))


def unregister_table(table: Table) -> None:
    """Drop the table from the catalog to simulate starting a new process."""
    table.spark.sql(f"DROP TABLE {table.name}")


def test_replace_overwrites_all_rows_and_schema(spark, table):
    assert not table.exists()
    table.replace(make_df(spark, SCHEMA, STORED_ROWS))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(make_df(spark, "other double, p string", [(0.5, "x")]))
    assert_rows(table.read(), [(0.5, "x")])


def test_append_preserves_duplicates_and_existing_files(spark, table):
    table.append(make_df(spark, SCHEMA, STORED_ROWS))
    files_before = list_data_files(table)
    table.append(
        make_df(spark, SCHEMA, [*STORED_ROWS, (4, "d", "w")]).select("p", "v", "k")
    )
    assert files_before < list_data_files(table)
    assert_rows(table.read(), [*STORED_ROWS, *STORED_ROWS, (4, "d", "w")])


@pytest.mark.parametrize("schema", ["k int, p string", "k double, v string, p string"])
def test_append_rejects_schema_mismatch(spark, table, schema):
    table.replace(make_df(spark, SCHEMA, STORED_ROWS))
    with pytest.raises(SchemaMismatchError):
        table.append(make_df(spark, schema, [{"k": 1}]))


def test_append_does_not_commit_temp_files_from_interrupted_append(spark, partitioned):
    partitioned.replace(make_df(spark, SCHEMA, STORED_ROWS))
    table_dir = local_path(partitioned.folder)
    orphaned_dir = (
        table_dir / "_temporary" / "0" / "task_202501010000_0001_m_000000" / "p=left"
    )
    shutil.copytree(table_dir / "p=x", orphaned_dir)
    partitioned.append(make_df(spark, SCHEMA, [(4, "d", "x")]))
    assert_rows(partitioned.read(), [*STORED_ROWS, (4, "d", "x")])


def test_read_for_update_recovers_unregistered_partitions_after_interrupted_append(
    spark, partitioned
):
    partitioned.replace(make_df(spark, SCHEMA, STORED_ROWS))
    failure_patch = mock.patch.object(
        spark.catalog, "recoverPartitions", side_effect=Stopped
    )
    with failure_patch, pytest.raises(Stopped):
        partitioned.append(make_df(spark, SCHEMA, [(4, "d", "new")]))
    assert_rows(partitioned.read_for_update(), [*STORED_ROWS, (4, "d", "new")])


def test_unregistered_table_recovers_latest_rows_from_storage(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a", "007")]))
    for value in ("b", "c"):
        unregister_table(table)
        upsert_unique(table, make_df(spark, SCHEMA, [(2, value, "007")]), ["k"])
    table.discard_history()
    unregister_table(table)
    assert_rows(table.read(), [(1, "a", "007"), (2, "c", "007")])


def test_append_does_not_modify_attached_source(spark, warehouse, tmp_path):
    df = make_df(spark, SCHEMA, STORED_ROWS)
    source_dir = tmp_path / "blue"
    df.write.parquet(str(source_dir))
    files_before = sorted(source_dir.iterdir())
    table = warehouse.bronze.table("attached")
    table.attach(Location(spark, str(source_dir)), df.schema)
    table.append(df)
    assert_rows(table.read(), STORED_ROWS * 2)
    assert sorted(source_dir.iterdir()) == files_before


def test_replace_rejects_foreign_table_with_same_name(spark, table):
    make_df(spark, SCHEMA, STORED_ROWS).write.saveAsTable(table.name)
    with pytest.raises(ForeignTableError):
        table.replace(make_df(spark, SCHEMA, []))
    assert_rows(table.read(), STORED_ROWS)


@pytest.mark.parametrize("name", ["", "..", "a/b", "/etc"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.bronze.table(name)


def test_partition_values_round_trip_and_support_pruning(spark, partitioned):
    values = ["a/b", "A/B", "100% =", " padded ", "O'Name, Ü", "007", "NULL", None]
    rows = [(key, "v", value) for key, value in enumerate(values)]
    partitioned.replace(make_df(spark, SCHEMA, [*rows, (99, "v", "")]))
    assert_rows(partitioned.read(), [*rows, (99, "v", None)])

    pruned_df = partitioned.read().where(
        partitioned.partitions_of(make_df(spark, SCHEMA, rows[:1]))
    )
    assert "PartitionFilters: []" not in get_physical_plan(pruned_df)
    assert_rows(pruned_df, rows[:1])


def test_upsert_moves_rows_between_partitions_and_skips_unaffected_partitions(
    spark, partitioned
):
    partitioned.replace(
        make_df(spark, SCHEMA, [*STORED_ROWS, (4, "d", None), (5, "e", "it's a/b")])
    )
    unaffected_files = {
        file for file in list_data_files(partitioned) if file.parent.name == "p=z"
    }
    moved_rows = [(1, "A", "y"), (4, "D", "new"), (5, None, "new")]
    upsert_unique(partitioned, make_df(spark, SCHEMA, moved_rows), ["k"])

    expected = [*STORED_ROWS[1:], *moved_rows]
    assert_rows(partitioned.read(), expected)
    assert_rows(spark.read.parquet(partitioned.folder.path), expected)
    assert unaffected_files and unaffected_files < list_data_files(partitioned)


def test_failed_rewrite_preserves_existing_rows(spark, table):
    table.replace(make_df(spark, SCHEMA, STORED_ROWS))
    with pytest.raises(PySparkException):
        table.rewrite(lambda df: df.withColumn("v", raise_error("v").cast("string")))
    assert_rows(table.read(), STORED_ROWS)
    unregister_table(table)
    assert_rows(table.read(), STORED_ROWS)


@pytest.mark.parametrize("new_process", [False, True])
def test_next_write_completes_interrupted_overwrite(
    spark, partitioned, monkeypatch, new_process
):
    def delete_partition_and_fail(self, df, mode):
        shutil.rmtree(local_path(self.folder) / "p=x")
        raise Stopped

    partitioned.replace(make_df(spark, SCHEMA, STORED_ROWS))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "_overwrite", delete_partition_and_fail)
        upsert_unique(partitioned, make_df(spark, SCHEMA, [(2, "B", "x")]), ["k"])
    if new_process:
        unregister_table(partitioned)

    upsert_unique(partitioned, make_df(spark, SCHEMA, [(3, "C", "z")]), ["k"])
    partitioned.discard_history()
    assert_rows(partitioned.read(), [(1, "a", "x"), (2, "B", "x"), (3, "C", "z")])
    staging_dir = local_path(partitioned.folder).parent / "_staging"
    assert not any(
        pq.read_metadata(file).num_rows for file in staging_dir.rglob("*.parquet")
    )


def test_rewrite_rejects_writes_to_undeclared_partitions(spark, partitioned):
    partitioned.replace(make_df(spark, SCHEMA, STORED_ROWS))
    with pytest.raises(ValueError):
        partitioned.rewrite(
            lambda df: df.withColumn("p", lit("y")), lambda df: df.where("p = 'x'")
        )
    assert_rows(partitioned.read(), STORED_ROWS)


def test_upsert_creates_table_merges_rows_and_rejects_duplicate_source_keys(
    spark, table
):
    upsert(
        table,
        make_df(spark, SCHEMA, [*STORED_ROWS, (None, "n", "x"), (None, "n", "x")]),
        ["k"],
    )
    with pytest.raises(KeyViolationError):
        upsert(
            table,
            make_df(spark, SCHEMA, [(2, "first", "y"), (2, "second", "y")]),
            ["k"],
        )
    upsert(table, make_df(spark, SCHEMA, [(1, None, "z")]), ["k"])
    assert_rows(
        table.read(),
        [(1, None, "z"), *STORED_ROWS[1:], (None, "n", "x"), (None, "n", "x")],
    )


def test_upsert_unique_skips_rewrite_for_stale_and_duplicate_rows(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "m", "x"), (None, "m", "x")]))
    files_before = list_data_files(table)
    upsert_unique(
        table,
        make_df(spark, SCHEMA, [(1, "a", "x"), (None, "m", "x")]),
        ["k", "p"],
        ["v"],
    )
    assert list_data_files(table) == files_before
    upsert_unique(table, make_df(spark, SCHEMA, [(None, "z", "x")]), ["k", "p"], ["v"])
    assert_rows(table.read(), [(1, "m", "x"), (None, "z", "x")])


def test_compaction_rewrites_only_fragmented_partitions(spark, partitioned):
    partitioned.replace(make_df(spark, SCHEMA, STORED_ROWS))
    unaffected_files = {
        file for file in list_data_files(partitioned) if file.parent.name != "p=x"
    }
    for _ in range(3):
        partitioned.append(make_df(spark, SCHEMA, STORED_ROWS[:1]))
    compact(partitioned)
    assert len(
        list_data_files(partitioned)
    ) == 3 and unaffected_files < list_data_files(partitioned)
    assert_rows(partitioned.read(), STORED_ROWS + STORED_ROWS[:1] * 3)


def test_lookup_cost_matches_brute_force_calculation(spark, partitioned):
    file_keys = {"x": [1, 2, 6], "y": [5, 10]}
    partitioned.replace(
        make_df(spark, SCHEMA, [(k, "v", p) for p in file_keys for k in file_keys[p]])
    )
    rows_read = [
        len(ks)
        for key in range(1, 11)
        for ks in file_keys.values()
        if ks[0] <= key <= ks[-1]
    ]
    assert_rows(
        estimate_lookup_cost(partitioned.read(), "k"), [(2, sum(rows_read) / 10 / 5)]
    )


def test_scratch_uses_shared_dir_and_workspace_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.SCRATCH_DIR_SETTING, str(tmp_path))
    materialized_df = scratch.materialize(session.range(3))
    with scratch.workspace(session) as workspace:
        for _ in range(3):
            workspace.keep(session.range(3), "loop")
        assert len(list(tmp_path.glob("work-*/loop-*"))) == 1
    assert len(list(tmp_path.iterdir())) == 1
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    def write_scratch_file(num_rows: int) -> Location:
        return Location(
            spark, scratch.materialize(spark.range(num_rows)).inputFiles()[0]
        )

    existing_file = write_scratch_file(1)
    with scratch.scratch_scope():
        outer_file = write_scratch_file(2)
        with scratch.scratch_scope():
            inner_files = run_concurrently(spark, write_scratch_file, [3, 4])
        assert outer_file.exists() and not any(file.exists() for file in inner_files)
    assert existing_file.exists() and not outer_file.exists()


def test_scratch_root_requires_shared_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_SETTING):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
