import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from riskloom.operators.checks import validate_table
from riskloom.plans.loading import export_csv
from riskloom.schemas import LABEL_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from riskloom.sources import scratch
from riskloom.sources.tables import (
    create_local_df,
    read_input,
    read_transactions,
    write_csv,
)
from tests.builders import make_transactions
from tests.support import assert_same_rows, configured, values


def write(directory: Path, text: str, filename: str = "input.csv") -> str:
    (directory / filename).write_text(text)
    return str(directory / filename)


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    # Synthetic edge-case strings that CSV writers often corrupt.
    texts = [
        " padded ",
        'say "hi"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#1",
        "é",
        '""',
    ]
    texts += ['"\0', '\0"', ",\0\0", '"', '"""', '",', '"\n"']
    precise_values = {
        "amount": 0.1 + 0.2,
        "transaction_start_time": datetime(2024, 2, 29, 1, 2, 3, 7),
    }
    df = make_transactions(
        spark, *({"product_category": text, **precise_values} for text in texts)
    )
    for _ in range(2):
        round_trip_df, report = export_csv(df, str(tmp_path / "out"))
        assert_same_rows(round_trip_df, df)
        assert report == {"rows": len(texts)}


def test_csv_converts_empty_strings_and_non_finite_numbers_to_null(spark, tmp_path):
    df = make_transactions(
        spark, {"batch_id": "", "amount": math.nan, "transaction_value": math.inf}
    )
    row = export_csv(df, str(tmp_path / "out")).table.first()
    assert (row.batch_id, row.amount, row.transaction_value) == (None, None, None)


@given(
    rows=st.lists(st.tuples(st.text(min_size=1), st.floats(-1e300, 1e300)), min_size=30)
)
def test_csv_round_trip_preserves_arbitrary_strings_and_doubles(spark, tmp_path, rows):
    df = create_local_df(spark, rows, "text string, number double")
    round_trip_df = export_csv(df, str(tmp_path / "out")).table
    assert sorted(map(tuple, round_trip_df.collect())) == sorted(rows)


def test_write_csv_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    notes_path = write(tmp_path, "keep me", "notes.txt")
    for path in (str(tmp_path), notes_path):
        with pytest.raises(FileExistsError):
            write_csv(make_transactions(spark, {}), path)
    assert Path(notes_path).read_text() == "keep me"


def test_columns_are_resolved_by_name_and_extras_dropped(spark, tmp_path):
    path = write(tmp_path, "note,is_high_risk,customer_id\nhello,1,007\n")
    assert [tuple(row) for row in read_input(spark, path, LABEL_SCHEMA).collect()] == [
        ("007", 1)
    ]


def test_camel_case_headers_are_recognised(spark, tmp_path):
    column_names = [name.title().replace("_", "") for name in TRANSACTION_COLUMNS]
    header = ",".join(column_names).replace("TransactionValue", "Value")
    line = "T,B,A,S,C,XTS,999,PV,PD,fares,CH,-20.0,20,2024-01-02T03:04:05Z,2,0"
    df = read_transactions(spark, write(tmp_path, f"{header}\n{line}\n"))
    assert df.schema == TRANSACTION_SCHEMA
    assert df.first()[-5:] == (-20.0, 20.0, datetime(2024, 1, 2, 3, 4, 5), 2, 0)


def test_numeric_formats_from_other_tools_are_parsed(spark, tmp_path):
    path = write(tmp_path, "whole,real\n20.0,-inf\n10,NA\nnan,1e3\n")
    df = read_input(spark, path, StructType.fromDDL("whole int, real double"))
    assert df.collect() == [(20, -math.inf), (10, None), (None, 1000)]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    df = read_input(spark, write(tmp_path, "a,b,c\n1,1.5,x\n2,,y\n"))
    assert [data_type for _, data_type in df.dtypes] == ["int", "double", "string"]


def test_large_csv_is_split_into_partitions_and_parsed_once(spark, tmp_path):
    lines = "".join(f'"C,""{i}""",1\n' for i in range(5000))
    path = write(tmp_path, f"customer_id,is_high_risk\n{lines}")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        labels_df = read_input(spark, path, LABEL_SCHEMA)
        write(tmp_path, "customer_id,is_high_risk\n" + '"two\nlines",0\n' * 5000)
        multiline_df = read_input(spark, path, LABEL_SCHEMA)
    assert len(labels_df.inputFiles()) == 4
    assert sorted(values(labels_df, "customer_id")) == sorted(
        f'C,"{i}"' for i in range(5000)
    )
    assert values(multiline_df, "customer_id") == ["two\nlines"] * 5000


def test_missing_empty_and_incomplete_inputs_fail(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_transactions(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="no files"):
        read_transactions(spark, str(tmp_path))
    with pytest.raises(ValueError, match="empty"):
        read_transactions(spark, write(tmp_path, ""))
    with pytest.raises(KeyError, match="is_high_risk"):
        read_input(spark, write(tmp_path, "customer_id\nC-1\n"), LABEL_SCHEMA)
    header_only_df = read_input(
        spark, write(tmp_path, "customer_id,is_high_risk\n"), LABEL_SCHEMA
    )
    with pytest.raises(ValueError, match="empty"):
        validate_table(header_only_df, ["absent"])


def test_read_fails_on_malformed_value_or_header_mismatch(spark, tmp_path):
    malformed_path = write(tmp_path, "customer_id,is_high_risk\nC-1,maybe\n")
    with pytest.raises(Exception, match="Unreadable number in is_high_risk: maybe"):
        read_input(spark, malformed_path, LABEL_SCHEMA).collect()
    write(tmp_path, "customer_id,is_high_risk\n1,0\n")
    write(tmp_path, "is_high_risk,customer_id\n0,1\n", "other.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_input(spark, str(tmp_path), LABEL_SCHEMA).collect()


def test_invalid_timestamps_become_null_only_in_lenient_mode(spark, tmp_path):
    line = "T,B,A,S,C,XTS,999,PV,PD,fares,CH,1,1,2024-02-30 00:00:00,2,0"
    path = write(tmp_path, f"{','.join(TRANSACTION_COLUMNS)}\n{line}\n")
    lenient_df = read_transactions(spark, path, lenient_times=True)
    assert values(lenient_df, "transaction_start_time") == [None]
    with pytest.raises(Exception, match="Unreadable time"):
        read_transactions(spark, path).collect()


def test_scratch_dirs_are_created_under_configured_checkpoint_dir(spark):
    first_dir, second_dir = (
        Path(urlparse(scratch.create_scratch_dir(spark)).path) for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.is_dir()
    assert first_dir.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
