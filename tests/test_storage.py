from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from wattshed.errors import MissingTableError
from wattshed.operators.tables import create_summary_df
from wattshed.sources.folders import Folder
from wattshed.sources.keyed_table import KeyedTable, newest
from wattshed.sources.parquet_tables import BUCKETS_SETTING
from wattshed.sources.scratch import CHECKPOINT_SETTING, materialize, get_checkpoint_dir
from wattshed.sources.warehouse import Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_can_be_overwritten_with_rows_read_from_itself(spark, warehouse):
    original_df = warehouse.write("layer/numbers", spark.range(3))
    warehouse.write("layer/numbers", warehouse.read("layer/numbers").filter("id > 0"))
    assert ids(warehouse.read("layer/numbers")) == [1, 2]
    assert ids(original_df) == [0, 1, 2]
    assert ids(spark.read.parquet(*warehouse.superseded("layer/*"))) == [0, 1, 2]


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.write("numbers", spark.range(1))
    with pytest.raises(RuntimeError), warehouse.publishing("numbers") as path:
        spark.range(5).write.parquet(path)
        raise RuntimeError
    assert ids(warehouse.read("numbers")) == [0]
    assert (
        ids(warehouse.write("numbers", spark.range(2)))
        == ids(warehouse.read("numbers"))
        == [0, 1]
    )


def test_record_round_trips_and_missing_record_raises(spark, tmp_path):
    warehouse = Warehouse(spark, f"file://{tmp_path}/with space")
    with pytest.raises(MissingTableError):
        warehouse.read_record("progress")
    warehouse.write_record("progress", {"city": "Süd"})
    assert warehouse.read_record("progress") == {"city": "Süd"}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def make_counter_table(warehouse):
    """Create a table that sums totals and keeps the latest note per key, partitioned by key length."""
    merge_rules = {"total": F.sum, "note": newest}
    partitions = {"size": F.length("key")}
    return KeyedTable(
        warehouse, "counts", ["key"], merge_rules, partitions, compact_after=2
    )


def batch(spark, *rows):
    return create_summary_df(spark, rows, "key string, total long, note string")


def test_upserts_merge_by_rule_ignore_replays_and_survive_compaction(spark, warehouse):
    table = make_counter_table(warehouse)
    assert table.last_batch() is None
    table.upsert(batch(spark, ("a", 2, "x"), ("b", 5, "kept")), 0)
    for batch_id in (1, 1, 2, 3, 2, 4):
        table.upsert(batch(spark, ("a", 10, None if batch_id == 4 else "y")), batch_id)
    assert warehouse.locate("counts/folded-*")
    assert sorted(table.read().collect()) == [("a", 42, None), ("b", 5, "kept")]
    latest_batch_df, affected_partitions = table.latest()
    assert table.read(
        affected_partitions, matching=latest_batch_df.select("key"), before=4
    ).collect() == [("a", 32, "y")]
    table.upsert(batch(spark, ("c", 1, None)), 9)
    with pytest.raises(ValueError, match="earlier batch 7"):
        table.upsert(batch(spark, ("c", 1, None)), 7)


def test_batch_reads_and_compacts_only_affected_partitions_without_listing_history(
    spark, warehouse, monkeypatch
):
    table = make_counter_table(warehouse)
    glob_patterns = []
    original_find = Folder.find
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: glob_patterns.append(pattern)
        or original_find(folder, pattern),
    )
    table.upsert(batch(spark, ("a", 1, None), ("bb", 1, None)), 0)
    for batch_id in range(1, 10):
        glob_patterns.clear()
        table.upsert(batch(spark, ("a", 1, None)), batch_id)
        allowed_prefixes = (
            f"counts/batch-{batch_id:010d}/",
            f"counts/folded-{batch_id - 1:010d}/",
        )
        assert all(pattern.startswith(allowed_prefixes) for pattern in glob_patterns)
    files = table.read(table.latest()[1]).inputFiles()
    assert len(files) <= 3 and all("/size=1/" in path for path in files)
    assert not warehouse.folder.find("counts/folded-*/*/size=2")
    assert sorted(table.read().collect()) == [("a", 10, None), ("bb", 1, None)]


def test_union_of_bucketed_tables_aggregates_across_both_inputs(spark):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, "4")
    df = session.range(40).selectExpr("string(id) AS building_id")
    union_df = materialize(df, by_building=True).union(
        materialize(df, by_building=True)
    )
    assert [
        row["count"] for row in union_df.groupBy("building_id").count().collect()
    ] == [2] * 40
