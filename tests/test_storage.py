from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from deskbook.operators import sieve
from deskbook.storage import table as table_module
from deskbook.storage.files import FileSystemClient
from deskbook.storage.parquet import OPEN_FILES_SETTING
from deskbook.storage.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    get_checkpoint_dir,
)
from deskbook.storage.table import Table
from tests.compare import measure_stage_metrics, values


@pytest.fixture
def rows(spark):
    return lambda values_sql: spark.sql(
        f"SELECT string(key) AS key, value FROM VALUES {values_sql} AS listed (key, value)"
    )


def test_failed_write_leaves_previous_version_readable(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(spark.range(100).filter("assert_true(id < 99) IS NULL"))
    assert values(table.read(), "id") == [0, 1, 2]
    assert len(table.unused_folders()) == 1


def test_reading_table_without_commits_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()


def test_replace_preserves_existing_snapshots_and_files(spark, out):
    table = Table(spark, out)
    snapshot_df = table.replace(spark.range(2))
    files_before = set(Path(out).rglob("*"))
    assert values(table.replace(spark.range(5, 6)), "id") == [5]
    assert values(snapshot_df, "id") == [0, 1]
    assert files_before < set(Path(out).rglob("*"))


def test_append_is_idempotent_for_replayed_batches(spark, out):
    for batch_id in (0, 0, 1, 0, 1):
        Table(spark, out).append(spark.range(batch_id + 1), batch=batch_id)
    assert values(Table(spark, out).read(), "id") == [0, 0, 1]


def test_upsert_replaces_all_rows_for_matching_keys_and_reports_changes(
    spark, out, rows
):
    table = Table(spark, out, ["key"])
    table.replace(rows("('a', 1), ('a', 2), ('b', 3), ('c', 4), (NULL, 5)"))
    table.upsert(rows("('a', 6), (NULL, 7)"), keys=rows("('b', 0)"))
    table.upsert(rows("('a', 8), ('d', 9)"))
    assert values(Table(spark, out).read(), "value") == [4, 7, 8, 9]
    removed_df, added_df = table.changes_since(1)
    assert (values(removed_df, "value"), values(added_df, "value")) == (
        [1, 2, 3, 5],
        [7, 8, 9],
    )
    assert all(
        changes_df.isEmpty() for changes_df in table.changes_since(table.version)
    )


def test_upsert_rewrites_only_affected_partitions(spark, out):
    table = Table(spark, out, ["id"], partition="id div 10")
    files_before = set(table.replace(spark.range(30)).inputFiles())
    table.upsert(spark.range(12, 14))
    assert {
        Path(file).parent.name for file in files_before ^ set(table.read().inputFiles())
    } == {"partition=1"}
    assert values(Table(spark, out).read_near(spark.range(25, 26)), "id") == list(
        range(20, 30)
    )


def test_compaction_preserves_rows_progress_and_older_files(spark, out, monkeypatch):
    monkeypatch.setattr(table_module, "MERGED_AT_ONCE", 2)
    table = Table(spark, out)
    initial_files = set(table.replace(spark.range(1)).inputFiles())
    for batch_id in (1, 2, 3, 4, 5, 5):
        table.append(spark.range(batch_id, batch_id + 1), batch=batch_id)
    assert values(table.read(), "id") == [0, 1, 2, 3, 4, 5]
    current_files = set(table.read().inputFiles())
    assert (
        initial_files < current_files
        and len({Path(file).parent for file in current_files}) == 3
    )


def test_writer_deletes_only_its_own_expired_versions(spark, out, monkeypatch):
    monkeypatch.setattr(table_module, "RETAINED_VERSIONS", 1)
    versions, table = [Table(spark, out).replace(spark.range(1))], Table(spark, out)
    versions += [table.replace(spark.range(1)) for _ in range(3)]
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in versions] == [
        True,
        False,
        True,
        True,
    ]


def test_table_key_is_persisted_and_enforced(spark, out, rows):
    Table(spark, out, ["key"]).replace(rows("('a', 1)"))
    Table(spark, out).mark(batch=1)
    with pytest.raises(ValueError, match="has the key"):
        Table(spark, out).append(rows("('a', 2)"))
    Table(spark, out, ["key"]).upsert(rows("('a', 3)"))
    assert values(Table(spark, out).read(), "value") == [3]


def test_commit_file_is_never_overwritten(spark, out):
    fs = FileSystemClient(spark, out)
    fs.create_text(f"{out}/1.json", "first")
    with pytest.raises(FileExistsError):
        fs.create_text(f"{out}/1.json", "second")
    assert (fs.read_text(f"{out}/1.json"), fs.count(out)) == ("first", 1)


def test_materialized_tables_remain_in_checkpoint_dir_until_scope_exits(spark):
    unscoped_df = materialize(spark.range(1), "lasting")
    with scratch_scope(spark):
        scoped_df = materialize_all([spark.range(1)], "passing")[0]
    paths = [Path(urlparse(df.inputFiles()[0]).path) for df in (unscoped_df, scoped_df)]
    assert all(
        path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path) for path in paths
    )
    assert [path.exists() for path in paths] == [True, False]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"


def test_upsert_and_changes_since_do_not_shuffle_unchanged_rows(spark, out, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    table = Table(spark, out, ["id"])
    updated_ids = range(0, 300_000, 100)
    table.replace(spark.range(300_000).selectExpr("id", "0 AS value"))
    updates_df = spark.range(0, 300_000, 100).selectExpr("id", "1 AS value")
    assert (
        measure_stage_metrics(spark, lambda: table.upsert(updates_df)).shuffled_rows
        < 50_000
    )
    table.mark(batch=1)

    def assert_expected_changes() -> None:
        for expected_value, changes_df in enumerate(table.changes_since(1)):
            assert values(changes_df, "id", "value") == [
                (key, expected_value) for key in updated_ids
            ]

    assert measure_stage_metrics(spark, assert_expected_changes).shuffled_rows < 50_000
    assert table.read().selectExpr(
        "count(*)", "count(DISTINCT id)", "sum(value)"
    ).first() == (300_000, 300_000, 3000)


def test_changes_across_replace_cover_all_keys_and_preserve_duplicates(
    spark, out, rows
):
    table = Table(spark, out, ["key"])
    table.replace(rows("('a', 1), ('a', 1), ('a', 1), ('b', 2)"))
    table.replace(rows("('a', 1), ('b', 2)"))
    table.upsert(rows("('b', 3), ('b', 3)"))
    assert [values(changes_df, "value") for changes_df in table.changes_since(1)] == [
        [1, 1, 2],
        [3, 3],
    ]


@pytest.mark.parametrize("words, kind", [(1, "bigint"), (100, "bigint"), (100, "int")])
def test_bloom_filter_results_are_exact_even_when_saturated(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(600).selectExpr("id", "nullif(id % 300, 0) AS key")
    bloom_filter = sieve.BloomFilter(
        spark.range(0, 300, 3).selectExpr(f"CAST(nullif(id, 0) AS {kind}) AS key"),
        ["key"],
    )
    assert values(bloom_filter.listed(df), "id") == list(range(0, 600, 3))
    assert values(bloom_filter.unlisted(df), "id") == [
        number for number in range(600) if number % 3
    ]


def test_stored_tables_are_smaller_than_default_parquet(spark, tmp_path):
    trades_df = spark.range(100_000).selectExpr(
        "id AS trade_id", "concat('hedge roll ', hash(id) % 5000) AS notes"
    )
    Table(spark, str(tmp_path / "stored")).replace(trades_df)
    trades_df.write.parquet(str(tmp_path / "plain"))
    sizes = {
        path.name: sum(file.stat().st_size for file in path.rglob("*.parquet"))
        for path in tmp_path.iterdir()
    }
    assert sizes["stored"] < 0.8 * sizes["plain"]


def test_bucketed_table_is_written_without_shuffle_or_sort(spark, out):
    table = Table(spark, out, ["id"])
    assert (
        measure_stage_metrics(
            spark, lambda: table.replace(spark.range(10_000))
        ).shuffled_rows
        == 0
    )
    table.replace(spark.range(100))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert values(table.read(), "id") == list(range(100))
    assert 7 in values(table.read_near(spark.range(7, 8)), "id")


def test_write_restores_open_files_session_config(spark, out, setting):
    Table(spark, out, ["id"]).replace(spark.range(3))
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    setting(OPEN_FILES_SETTING, 2)
    assert Table(spark, out, ["id"]).replace(spark.range(100)).count() == 100
    assert spark.conf.get(OPEN_FILES_SETTING) == "2"
