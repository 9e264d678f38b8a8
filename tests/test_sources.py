"""Tests for lossless file format round trips and atomic writes to stored tables."""

import itertools
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.sources import files
from tallymill.sources.formats import (
    MissingColumnsError,
    SingleLineCsv,
    read_csv_with_header,
)
from tallymill.sources.stored import StoredTable, overwrite_tables
from tallymill.sources.tables import create_literal_df
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import with_task_failure, collect_sorted_tuples


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_round_trip_preserves_all_values(spark, tmp_path, file_format):
    special_strings = map("".join, itertools.product('",\n\r\\ \t#a', repeat=3))
    values = [*EDGE_CASE_STRINGS, *special_strings]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [{"first": value, "at": timestamp, "last": value} for value in values] + [{}]
    df = create_literal_df(spark, rows, "first string, at timestamp_ntz, last string")
    table = StoredTable(spark, str(tmp_path), file_format)
    table.replace(df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)


def test_csv_maps_types_by_header_and_handles_latin1_and_crlf(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        "Sub-Category,Sales,Postal Code\r\nCafé,7,00123\r\n".encode("latin-1")
    )
    column_types = {"sales_amount": "int", "sub_category": "string"}
    aliases = {"sales": "sales_amount"}
    df = read_csv_with_header(
        spark, str(path), column_types, aliases, encoding="ISO-8859-1"
    )
    expected = {"sub_category": "Café", "sales_amount": 7, "postal_code": "00123"}
    assert df.first().asDict() == expected


def test_single_line_csv_is_split_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    path = tmp_path / "large.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    path.write_text("n,note\n" + "".join(f'{i},"a, ""b"""\n' for i in range(500)))
    unsplit_df = read_csv_with_header(session, str(path), {"n": "int"})
    split_df = read_csv_with_header(session, SingleLineCsv(str(path)), {"n": "int"})
    assert unsplit_df.rdd.getNumPartitions() == 1 < split_df.rdd.getNumPartitions()
    assert (
        collect_sorted_tuples(split_df)
        == collect_sorted_tuples(unsplit_df)
        == [(i, 'a, "b"') for i in range(500)]
    )


def test_missing_or_invalid_csv_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_with_header(spark, str(tmp_path / "absent.csv"), {"n": "int"})
    # Synthetic files: a.csv has text in a numeric column, and b.csv has its columns swapped.
    (tmp_path / "a.csv").write_text("n,m\nseven,1\n")
    with pytest.raises(MissingColumnsError, match="other"):
        read_csv_with_header(spark, str(tmp_path), {"other": "int"})
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv_with_header(spark, str(tmp_path), {"n": "int"}).collect()
    (tmp_path / "b.csv").write_text("m,n\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_with_header(spark, str(tmp_path), {"n": "string"}).collect()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space"))
    assert table.read_if_present() is None
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(with_task_failure(spark.range(5)))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_overwrite_tables_commits_nothing_if_any_write_fails(spark, tmp_path):
    table_a, table_b = (StoredTable(spark, str(tmp_path / name)) for name in "ab")
    overwrite_tables(spark, [(table_a, spark.range(1)), (table_b, spark.range(1))])
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_tables(
            spark,
            [(table_a, spark.range(5)), (table_b, with_task_failure(spark.range(5)))],
        )
    assert table_a.read().count() == table_b.read().count() == 1


def test_overwriting_table_from_itself_retains_previous_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(2))
    for _ in range(2):
        table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert collect_sorted_tuples(table.read()) == [(20,), (21,)]
    assert collect_sorted_tuples(original_df) == [(0,), (1,)]
    assert [Path(folder).name[:15] for folder in table.superseded()] == [
        "0000000000-full"
    ]


def test_versioned_append_is_idempotent_even_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    table.compact(table.read())
    table.append(spark.range(1, 2), version=1)
    table.append(spark.range(2, 3), version=2)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    assert len(table.folders()) == 2
    assert collect_sorted_tuples(table.read_if_present(before=1)) == [(0,)]


def test_data_size_includes_only_data_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "csv")
    table.replace(spark.range(100, numPartitions=3))
    expected = sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
    assert files.get_data_size_bytes(spark, table.folders()[0]) == expected


def test_write_json_file_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "plan.json")
    files.write_json_file(spark, path, {"name": "é"})
    with pytest.raises(FileExistsError):
        files.write_json_file(spark, path, {})
    assert files.read_json_file(spark, path) == {"name": "é"}
