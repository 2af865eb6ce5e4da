"""Tests for idempotent table sinks and shared intermediate storage."""

import os
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from footfall.session import settings
from footfall.sinks import COMPACTION_SETTING, BatchTable, KeyedTable
from footfall.storage import (
    Folder,
    frees_intermediates,
    materialize,
    get_shared_root,
    staged,
)
from tests.helpers import assert_rows, list_intermediate_tables, table

SCHEMA = "key int, value string"


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    batch_table = BatchTable(Folder(spark, str(tmp_path)), SCHEMA)
    df = table(spark, SCHEMA, [(1, "a")])
    with pytest.raises(Exception, match="disk full"):
        batch_table.append(
            df.withColumn("value", F.raise_error("disk full").cast("string")), 0
        )
    assert_rows(batch_table.read(), [])

    for batch_id in (0, 0, 1):
        batch_table.append(df, batch_id)
    assert_rows(batch_table.read(), [(1, "a")] * 2)
    assert_rows(batch_table.read(before=1), [(1, "a")])
    assert_rows(spark.read.parquet(str(tmp_path)), [(1, "a", 0), (1, "a", 1)])


def test_forget_deletes_only_batches_from_current_run(spark, tmp_path):
    previous_run, current_run = (
        BatchTable(Folder(spark, str(tmp_path)), SCHEMA) for _ in range(2)
    )
    for run, batch_id in (
        (previous_run, 0),
        (current_run, 0),
        (current_run, 1),
        (current_run, 2),
    ):
        run.append(table(spark, SCHEMA, [(batch_id, "a")]), batch_id)
    current_run.forget(before=2)
    assert current_run.batches() == [0, 2]


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    with settings(spark, {COMPACTION_SETTING: "2"}):
        keyed_table = KeyedTable(Folder(spark, str(tmp_path)), SCHEMA, ["key"])
    expected = {}
    for batch_id, change in enumerate(
        [(1, "a"), (2, "b"), (1, None), (3, "c"), (2, "d"), (3, "e")]
    ):
        for _ in range(2):
            keyed_table.upsert(table(spark, SCHEMA, [change]), batch_id)
        assert_rows(keyed_table.read(before=batch_id), expected.items())
        expected.update([change])
    assert_rows(keyed_table.read(), expected.items())
    assert_rows(
        keyed_table.read(among=table(spark, "key int", [(2,), (9,)])), [(2, "d")]
    )
    assert "batch=0" not in os.listdir(tmp_path / "changes")


def test_small_lookup_prunes_segments_by_key(spark, tmp_path):
    with settings(spark, {COMPACTION_SETTING: "1"}):
        keyed_table = KeyedTable(Folder(spark, str(tmp_path)), SCHEMA, ["key"])
    for batch_id in range(4):
        keys_df = spark.range(10_000 * batch_id, 10_000 * (batch_id + 1))
        keyed_table.upsert(
            keys_df.selectExpr("int(id) AS key", "string(id) AS value"), batch_id
        )
    matched_df = keyed_table.read(among=table(spark, "key int", [(20_007,)]))
    assert_rows(matched_df, [(20_007, "20007")])
    assert all("/segments/batch=2/" in file for file in matched_df.inputFiles())

    keyed_table.expire("key", below=19_999)
    assert tuple(keyed_table.read().agg(F.min("key"), F.count("*")).first()) == (
        10_000,
        30_000,
    )


def test_unreferenced_intermediate_tables_are_deleted(spark):
    @frees_intermediates
    def materialize_twice(fail):
        result_df = materialize(materialize(spark.range(3)).where("id > 0"))
        return result_df.select("missing") if fail else result_df

    tables_before = list_intermediate_tables(spark)
    with pytest.raises(Exception, match="missing"):
        materialize_twice(fail=True)
    assert_rows(materialize_twice(fail=False), [(1,), (2,)])
    assert len(list_intermediate_tables(spark) - tables_before) == 1


def test_intermediate_tables_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        files = [file.removeprefix("file://") for file in staged_df.inputFiles()]
        assert all(
            file.startswith(checkpoint_dir) and os.path.exists(file) for file in files
        )
    assert not any(map(os.path.exists, files))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(session)


def test_settings_are_restored(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "11", "spark.footfall.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "11"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.footfall.trial", None) is None
