"""Tests for CSV export ingestion. All exports, including the malformed lines, are synthetic."""

from datetime import datetime

import pytest

from riskloom.plans.loading import ingest_exports, read_quarantined_lines
from riskloom.schemas import LINE_SCHEMA, TRANSACTION_COLUMNS
from riskloom.sources import csv_exports
from riskloom.sources.tables import create_local_df
from tests.builders import DEFAULT_TRANSACTION
from tests.support import configured, collect_by_key, values

HEADER = ",".join(TRANSACTION_COLUMNS)


def line(columns=TRANSACTION_COLUMNS, **overrides) -> str:
    fields = {"transaction_id": "T-1", **DEFAULT_TRANSACTION, **overrides}
    return ",".join(str(fields[name]) for name in columns)


def make_lines(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_local_df(spark, rows, LINE_SCHEMA)


def parse_field_cases(spark, cases):
    lines = [HEADER, *(line(**{name: text}) for name, text, *_ in cases)]
    return (
        csv_exports.parse_lines(make_lines(spark, a=lines)).orderBy("line_no").collect()
    )


def test_parses_valid_field_values(spark):
    cases = [
        ("amount", "-1.5e3", -1500.0),
        ("amount", "+.5", 0.5),
        ("amount", '"7."', 7.0),
        ("amount", "", None),
        ("country_code", "+007", 7),
        ("country_code", "-2147483648", -(2**31)),
        ("batch_id", '""', None),
        ("batch_id", " padded ", " padded "),
        ("batch_id", '"a,""b"""', 'a,"b"'),
        ("batch_id", '"' + 'x""' * 50_000 + '"', 'x"' * 50_000),
        (
            "transaction_start_time",
            "2024-02-29T23:59:59.5Z",
            datetime(2024, 2, 29, 23, 59, 59, 500_000),
        ),
    ]
    for (name, _, expected), row in zip(
        cases, parse_field_cases(spark, cases), strict=True
    ):
        assert (row.reason, row[name]) == (None, expected)


def test_rejects_lines_with_invalid_field_values(spark):
    invalid_values = {
        "amount": ["NaN", "Infinity", "1e999", " 5", "5d", "0x10", '"1,000"', "."],
        "country_code": ["2147483648", "1.0", "7 ", "٧", "+"],
        "transaction_start_time": [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01",
            "2024-1-1 00:00:00",
            "2024-01-01T00:00:00+01:00",
            "2024-01-01 00:00:00.1234567",
        ],
    }
    cases = [(name, text) for name, texts in invalid_values.items() for text in texts]
    for (name, text), row in zip(cases, parse_field_cases(spark, cases), strict=True):
        assert (row.reason, row.line_text) == (
            f"unreadable {name}",
            line(**{name: text}),
        )


def test_parses_each_line_using_its_file_header(spark):
    reordered_columns = ("note", *reversed(TRANSACTION_COLUMNS))
    lines_df = make_lines(
        spark,
        plain=[HEADER, line(), "", None, line() + ",", line(batch_id='a"b'), HEADER],
        reordered=[
            ",".join(f'"{name}"' for name in reordered_columns),
            line(reordered_columns, note="n"),
        ],
        twice=[HEADER + ",amount", line() + ",1"],
        headless=[None, line()],
    )
    parsed_rows = collect_by_key(
        csv_exports.parse_lines(lines_df), "file_name", "line_no"
    )
    assert parsed_rows["plain", 2][2:] == parsed_rows["reordered", 2][2:]
    assert {
        key: row.reason and row.reason[:16] for key, row in parsed_rows.items()
    } == {
        ("plain", 2): None,
        ("plain", 5): "the field count ",
        ("plain", 6): "broken quoting",
        ("plain", 7): "unreadable count",
        ("reordered", 2): None,
        ("twice", 2): "the header does ",
        ("headless", 2): "the header does ",
    }


def test_reports_validation_status_per_file(spark):
    lines_df = make_lines(
        spark,
        good=[HEADER + ",extra", "unreadable but counted"],
        blank=[None],
        header_only=[HEADER, ""],
        renamed=[
            HEADER.replace("amount", "Amount").replace("batch_id", "batch_id "),
            line(),
        ],
    )
    files = collect_by_key(
        csv_exports.check_files(csv_exports.describe_files(lines_df)), "file_name"
    )
    assert {name: row[1:] for name, row in files.items()} == {
        "good": (1, [], "ok", 2),
        "blank": (0, list(TRANSACTION_COLUMNS), "empty", 1),
        "header_only": (0, [], "empty", 2),
        "renamed": (1, ["batch_id", "amount"], "missing_columns", 2),
    }


def test_inferred_types_cover_every_value(spark):
    lines = [
        "whole,gap,huge,blank,word",
        f"1,1,{2**63},,1",
        "-2,,1,,one",
        "short",
        'x"x,x,x,x,x',
    ]
    columns = collect_by_key(
        csv_exports.infer_column_types(make_lines(spark, a=lines)), "column_name"
    )
    assert {name: row[3:] for name, row in columns.items()} == {
        "whole": (2, 0, "bigint"),
        "gap": (1, 1, "double"),
        "huge": (2, 0, "double"),
        "blank": (0, 2, "double"),
        "word": (2, 0, "string"),
    }


def test_preserves_line_numbers_when_file_spans_partitions(spark, tmp_path):
    (tmp_path / "long export.csv").write_text(
        "".join(f"line {line_no}\r\n" for line_no in range(1, 501))
    )
    (tmp_path / "nothing.csv").touch()
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        rows = csv_exports.read_lines(spark, str(tmp_path)).collect()
    actual = sorted((row.file_name.rpartition("/")[2], *row[1:]) for row in rows)
    expected = [
        ("long%20export.csv", line_no, f"line {line_no}") for line_no in range(1, 501)
    ]
    assert actual == [*expected, ("nothing.csv", 1, None)]


def test_reruns_load_only_new_lines(spark, tmp_path):
    initial_lines = [HEADER, line(), line(), "broken"]
    extended_df = make_lines(
        spark, a=[*initial_lines, line(transaction_id="T-2")], b=[HEADER, line()]
    )
    batches = [
        make_lines(spark, a=initial_lines),
        make_lines(spark, a=initial_lines),
        extended_df,
    ]
    results = [ingest_exports(lines_df, str(tmp_path)) for lines_df in batches]
    counts = [(report["loaded"], report["quarantined"]) for _, report in results]
    assert counts == [(2, 1), (0, 1), (2, 1)]
    loaded_rows = collect_by_key(results[-1].table, "file_name", "line_no")
    assert sorted(loaded_rows) == [("a", 2), ("a", 3), ("a", 5), ("b", 2)]
    assert values(read_quarantined_lines(spark, str(tmp_path)), "line_text") == [
        "broken"
    ]


def test_late_lines_and_corrected_files_are_loaded_exactly_once(spark, tmp_path):
    complete_lines = [HEADER, line(), line(), line()]
    invalid_header = HEADER.replace("amount", "sum")
    initial_df = make_lines(
        spark,
        a=complete_lines,
        b=[invalid_header, line()],
        c=[HEADER, "x"],
        d=[HEADER, "y"],
    )
    ingest_exports(
        initial_df.filter("NOT (file_name = 'a' AND line_no = 3)"), str(tmp_path)
    )
    corrected_df = make_lines(
        spark, a=complete_lines, b=[HEADER, line()], c=[HEADER, line()]
    )
    loaded_df, report = ingest_exports(corrected_df, str(tmp_path))
    assert report["loaded"] == 3
    expected = [("a", 2), ("a", 3), ("a", 4), ("b", 2), ("c", 2)]
    assert sorted(collect_by_key(loaded_df, "file_name", "line_no")) == expected
    assert values(read_quarantined_lines(spark, str(tmp_path)), "line_text") == ["y"]


def test_rerun_recovers_from_partial_load(spark, tmp_path, monkeypatch):
    lines_df = make_lines(spark, a=[HEADER, line(), "broken"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(csv_exports, "check_files", lambda _: 1 / 0)
        ingest_exports(lines_df, str(tmp_path))
    assert ingest_exports(lines_df, str(tmp_path)).table.count() == 1
    assert read_quarantined_lines(spark, str(tmp_path)).count() == 1


def test_empty_input_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="empty"):
        ingest_exports(make_lines(spark), str(tmp_path))
