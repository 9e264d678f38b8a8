"""Tests for profile features, runtime audience selection and the segment ETL."""

import pytest

from tallymill.campaign import segment_etl
from tallymill.campaign.audiences import select_audiences
from tallymill.campaign.features import customer_features, read_profiles
from tallymill.sources.formats import MissingColumnsError, write_files
from tests.support import (
    fail,
    with_task_failure,
    stages,
    stored,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def profiles(spark):
    attributes = {
        "year_birth": 1984,
        "education": "phd",
        "income": 80_000.0,
        "num_web_purchases": 3,
    }
    rows = [
        {"person_id": 1, "mnt_wines": 1000, "mnt_fruits": 200, **attributes},
        {"person_id": 2},
    ]
    return table(spark, "campaign_customers", rows)


def test_computes_features_from_tsv(spark, profiles, tmp_path):
    write_files(profiles, str(tmp_path / "profiles"), "csv", sep="\t")
    assert collect_sorted_tuples(
        customer_features(read_profiles(spark, str(tmp_path / "profiles")))
    ) == [
        (1, 1200, 3600.0, "Premium", 40, "Middle-Aged", 5, 2000.0, 0.015, 84.0),
        (2, 0, None, "Budget", None, None, None, None, None, None),
    ]
    with pytest.raises(MissingColumnsError, match="income"):
        customer_features(profiles.drop("income"))


def test_audience_parameter_binding_prevents_sql_injection(profiles):
    conditions = {
        "exact": "education = :level",
        "pattern": "education RLIKE '^[a-z]{3}$'",
    }
    # The parameter value is a synthetic SQL injection payload.
    audiences_df = select_audiences(
        profiles, conditions, {"level": "' OR '' = '"}, "age * 2"
    )
    assert collect_sorted_tuples(
        audiences_df, "audience", "person_id", "value_score"
    ) == [("pattern", 1, 80.0)]


def test_audiences_use_existing_age_or_require_birth_year(profiles):
    no_birth_year_df = profiles.drop("year_birth")
    audiences_df = select_audiences(
        no_birth_year_df.selectExpr("*", "7 AS age"), {"all": "true"}, {}, "age"
    )
    assert collect_sorted_tuples(audiences_df, "age") == [(7,), (7,)]
    with pytest.raises(MissingColumnsError, match="year_birth"):
        select_audiences(no_birth_year_df, {"all": "true"}, {}, "age")


def test_retry_resumes_from_extracted_file(spark, profiles, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patch.setattr(segment_etl, "with_segments", fail)
        segment_etl.run_segment_etl(profiles, str(tmp_path), run_id="today")
    segment_etl.run_segment_etl(
        with_task_failure(profiles), str(tmp_path), run_id="today"
    )
    assert stages(spark, tmp_path).count(("transform", "FAILED")) == 2
    summary = stored(spark, tmp_path / "load_summary", "json").first()
    assert tuple(summary) == (2, 1200, {"High Value": 1, "Regular": 1})
