"""Tests for reading plain-text logs and extracting entries that span block boundaries."""

import pytest

from tallymill.logs import sql
from tallymill.logs.entries import extract_error_entries
from tallymill.logs.lines import read_log_files
from tallymill.logs.report import run_log_analysis
from tallymill.sources.tables import read_table
from tests.support import assert_matches_sql, stored, collect_sorted_tuples


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {i} ERROR" if i % 7 else "" for i in range(400)]
    (tmp_path / "a.log").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.log").write_text("2025-06-30 10:00:00 INFO only\n")
    lines_df = read_log_files(session, str(tmp_path / "*.log"))
    first_file_df = lines_df.filter("file_name LIKE '%/a.log'")
    assert collect_sorted_tuples(first_file_df, "line_no", "line_text") == list(
        enumerate(lines, start=1)
    )

    report_df = run_log_analysis(lines_df, str(tmp_path / "output"))
    assert collect_sorted_tuples(report_df, "level", "total_lines") == [
        (None, 400),
        ("INFO", 1),
    ]
    assert stored(spark, tmp_path / "output" / "error_lines").count() == sum(
        map(bool, lines)
    )


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_log_files(spark, str(tmp_path / "*.log"))


@pytest.mark.parametrize("block_lines", [1, 3])
def test_error_entries_are_independent_of_block_size(spark, sample_dir, block_lines):
    entries_df = extract_error_entries(
        read_table(spark, sample_dir, "log_lines"), block_lines
    )
    assert_matches_sql(entries_df, sample_dir, sql.LOG_ERROR_ENTRIES)
