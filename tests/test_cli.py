"""Tests for the command-line interface."""

import pytest

from tallymill.cli import find_queries, main
from tallymill.warehouse.staging import FEED_FILES, get_required_columns
from tests.support import stored, collect_sorted_tuples


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(find_queries())
    assert all(query.__doc__ for query in find_queries().values())


def test_query_writes_output_and_fails_if_path_exists(spark, sample_dir, tmp_path):
    arguments = [
        "query",
        "taxi_airport_trips",
        sample_dir,
        "--out",
        str(tmp_path / "airports"),
    ]
    assert main(arguments) == 0
    assert spark.read.parquet(str(tmp_path / "airports")).count() == 2
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(arguments)


def test_job_reads_input_files_and_writes_to_output_dir(spark, tmp_path):
    (tmp_path / "app.log").write_text("2025-06-30 10:00:00 ERROR made-up failure\n")
    assert (
        main(["analyse-logs", str(tmp_path / "app.log"), "--out", str(tmp_path)]) == 0
    )
    report_df = stored(spark, tmp_path / "level_report")
    assert collect_sorted_tuples(report_df, "level", "error_lines") == [("ERROR", 1)]


def test_nightly_load_is_idempotent(spark, tmp_path):
    for feed, file_name in FEED_FILES.items():
        columns = get_required_columns(feed)
        (tmp_path / file_name).write_text(
            f"{','.join(columns)}\n{','.join('1' * len(columns))}\n"
        )
    arguments = [
        "load-night",
        str(tmp_path),
        "2025-07-01T06:00",
        "--out",
        str(tmp_path / "out"),
    ]
    for _ in range(2):
        assert main([*arguments, "--single-line", "stg_sales"]) == 0
    assert stored(spark, tmp_path / "out/sales_facts").count() == 1
