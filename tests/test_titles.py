"""Tests for the titles catalogue ETL and its quality and performance reports."""

import pytest

from tallymill.plans.runlog import read_run_log
from tallymill.sources.formats import MissingColumnsError
from tallymill.sources.tables import read_table
from tallymill.titles.etl import (
    STAGES,
    EmptyCatalogueError,
    compute_output_quality,
    run_cleaning_etl,
)
from tallymill.titles.performance import LoadLimits, report_load_performance
from tallymill.titles.profile import publish_quality_profile
from tests.support import stored, table, collect_sorted_tuples

CATALOGUE_CSV = """show_id,type,title,country,release_year,duration
s1,Movie,"  o'hara's
return ","Zed, Alba",2020,95 min
x2,TV Show,,,1800,2 Seasons
"""


def test_etl_cleans_titles_scores_quality_and_logs_stages(spark, tmp_path):
    (tmp_path / "titles.csv").write_text(CATALOGUE_CSV)
    cleaned_df = run_cleaning_etl(spark, str(tmp_path / "titles.csv"), str(tmp_path))
    derived_columns = (
        "title_cleaned",
        "country_standardized",
        "content_age",
        "duration_minutes",
    )
    assert collect_sorted_tuples(cleaned_df, "show_id", *derived_columns) == [
        ("s1", "O'Hara'S\nReturn", "Alba, Zed", 5, 95),
        ("x2", None, None, None, None),
    ]
    assert compute_output_quality(cleaned_df).first().quality_score == pytest.approx(
        (500 / 6 + 50 + 100) / 3
    )
    log_rows = collect_sorted_tuples(
        read_run_log(spark, str(tmp_path)), "stage", "records"
    )
    assert log_rows == sorted((stage, 2) for stage in (*STAGES, "run"))


def test_performance_report_is_written_when_threshold_is_not_met(spark, tmp_path):
    (tmp_path / "titles.csv").write_text(
        "show_id,title,release_year\ns1,Été,2000\ns1,,1800\n"
    )
    run_cleaning_etl(spark, str(tmp_path / "titles.csv"), str(tmp_path), run_id="timed")
    limits = LoadLimits(least_rows_per_second=1e9)
    report_df = report_load_performance(spark, str(tmp_path), "timed", limits)
    rows_by_stage = {row.stage: row for row in report_df.collect()}
    total_row = rows_by_stage.pop("total")
    assert rows_by_stage.keys() == set(STAGES) and all(
        row[6:] == (None,) * 5 for row in rows_by_stage.values()
    )
    assert {row[1:3] for row in (total_row, *rows_by_stage.values())} == {
        (2, 9 / 2**20)
    }
    assert total_row.seconds == pytest.approx(
        sum(row.seconds for row in rows_by_stage.values())
    )
    assert total_row.slowest_stage == max(
        rows_by_stage, key=lambda stage: rows_by_stage[stage].seconds
    )
    assert total_row.quality_score == pytest.approx((50 + 75 + 50) / 3)
    written_row = (
        stored(spark, tmp_path / "load_performance", "json")
        .filter("stage = 'total'")
        .first()
    )
    assert (
        written_row.performance_passed is False
        and written_row.limits.least_rows_per_second == 1e9
    )


@pytest.mark.parametrize(
    ("content", "error"),
    [("show_id,title\n", EmptyCatalogueError), ("show_id\ns1\n", MissingColumnsError)],
)
def test_etl_raises_on_empty_input_or_missing_columns(spark, tmp_path, content, error):
    (tmp_path / "titles.csv").write_text(content)
    with pytest.raises(error):
        run_cleaning_etl(spark, str(tmp_path / "titles.csv"), str(tmp_path))
    assert not (tmp_path / "cleaned_titles").exists()


@pytest.mark.parametrize(("invalid", "label"), [(99, "Good"), (100, "Needs Attention")])
def test_usability_label_depends_on_invalid_value_count(
    spark, tmp_path, invalid, label
):
    rows = [{"show_id": "s1", "title": "A", "content_type": "Play"}] * invalid
    publish_quality_profile(table(spark, "media_titles", rows), str(tmp_path))
    report = stored(spark, tmp_path / "quality_report", "json").first()
    assert (report.usability, report.completeness_percent) == (label, 25.0)
    assert [tuple(issue) for issue in report.validity_issues] == [
        ("content_type", invalid)
    ]
