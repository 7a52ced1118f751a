import pytest
from pyspark.sql.functions import lit, raise_error
from riskloom.sources.stored import BatchTable, KeyedTable
from riskloom.sources.tables import create_local_df
from tests.builders import make_delivery, write_stream_file
from tests.support import get_physical_plan


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, value int")


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_latest_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(
        make_key_value_df(
            spark, ("a", 1), ("a", 2), ("b", 3), ("b", 3), ("c", 4), ("d", 5)
        )
    )
    original_df = table.read()
    table.upsert(
        make_key_value_df(spark, ("a", 6), ("e", 7)),
        deleted=make_key_value_df(spark, ("c", 0), ("d", 0)),
    )
    table.upsert(make_key_value_df(spark, ("a", None), ("d", 8)))
    assert collect_sorted(table.read()) == [
        ("a", None),
        ("b", 3),
        ("b", 3),
        ("d", 8),
        ("e", 7),
    ]
    assert original_df.count() == 6


def test_failed_upsert_is_not_visible_to_readers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert(make_key_value_df(spark, ("a", 1)))
    failing_df = spark.range(1).select(
        lit("a").alias("key"), raise_error("stop").cast("int")
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df.toDF("key", "value"))
    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(make_key_value_df(spark, ("a", 2)))
    assert collect_sorted(table.read()) == [("a", 2)]


def test_changes_are_compacted_into_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", compact_after=2)
    for value in range(3):
        table.upsert(make_key_value_df(spark, ("a", value), (str(value), value)))
    assert collect_sorted(table.read()) == [("0", 0), ("1", 1), ("2", 2), ("a", 2)]
    assert "Join" not in get_physical_plan(table.read())


def test_small_changes_are_merged_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", compact_after=2)
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    table.upsert(
        make_key_value_df(spark, ("1", 1)), deleted=make_key_value_df(spark, ("2", 0))
    )
    for value in (2, 3):
        table.upsert(make_key_value_df(spark, ("1", value)))
    assert collect_sorted(table.read().filter("key IN ('1', '2')")) == [("1", 3)]
    assert table.read().count() == 19_999
    active_dirs = {str(path) for path in tmp_path.iterdir()} - set(table.superseded())
    assert active_dirs == {
        f"{tmp_path}/00000001-snapshot",
        f"{tmp_path}/00000006-merged",
    }


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(make_key_value_df(spark, ("a", 0)), 0)
    write_stream_file(
        tmp_path / "batch_no=1",
        "part-0",
        [{"key": "a", "value": 1}],
        make_key_value_df(spark).schema,
    )
    assert collect_sorted(table.read()) == [("a", 0)] and table.next_batch_no() == 1


def test_batch_write_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"))
    assert table.next_batch_no() == 0
    for batch_no in (0, 1, 1):
        table.write(make_key_value_df(spark, ("a", batch_no)), batch_no)
    assert collect_sorted(table.read()) == [("a", 0), ("a", 1)]
    assert table.next_batch_no() == 2


EARLY_DELIVERIES = [
    make_delivery(1, "T-0", transaction_value=1.0),
    make_delivery(2, "new", transaction_value=2.0),
]
LATE_DELIVERIES = [
    make_delivery(3, "T-0", transaction_value=None),
    make_delivery(4, "T-2", customer_id="heir", transaction_value=4.0),
]
