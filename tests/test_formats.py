"""Tests for format recommendations, dictionary encoding, type narrowing and migration."""

import json

import pytest

from tallymill.formats import migration, sql
from tallymill.formats.advice import rank_formats
from tallymill.formats.categories import decode_categories, write_encoded_table
from tallymill.formats.migration import Migration, MigrationMismatchError, TextDataset
from tallymill.formats.narrowing import write_narrowed_table
from tallymill.sources.tables import read_table
from tests.support import stages, stored, table, collect_sorted_tuples


def test_ranks_formats_by_requirements_and_breaks_ties_by_simplicity(spark):
    requirements = {"dataset_id": 1, "data_size": "large", "human_readable": "required"}
    rows = [
        requirements | {"storage_cost": "Critical"},
        requirements | {"dataset_id": 2, "data_size": None},
    ]
    rows[1]["schema_evolution"] = "frequent"
    ranked_df = rank_formats(table(spark, "storage_requirements", rows)).filter(
        "format_rank <= 2"
    )
    assert collect_sorted_tuples(ranked_df.drop("dataset_name")) == [
        (1, "avro", 7, 2, False, ["data_size"], ["human_readable"]),
        (1, "parquet", 8, 1, True, ["data_size"], ["human_readable"]),
        (2, "avro", 7, 2, False, ["schema_evolution"], ["human_readable"]),
        (2, "json", 7, 1, True, ["human_readable"], ["schema_evolution"]),
    ]


def test_dictionary_encoding_round_trips(split_spark, tmp_path):
    df = split_spark.range(8).selectExpr(
        "id",
        "elt(int(id) % 4 + 1, 'b', '', NULL, 'B') few",
        "string(id % 4) half",
        "string(NULL) unfilled",
    )
    dictionary_df = write_encoded_table(df, str(tmp_path))
    assert collect_sorted_tuples(dictionary_df) == [
        ("few", text, code, 2, 3 / 8) for code, text in enumerate(("", "B", "b"))
    ]
    encoded_df = stored(split_spark, tmp_path / "encoded")
    assert dict(encoded_df.dtypes)["few"] == "bigint"
    assert collect_sorted_tuples(
        decode_categories(encoded_df, dictionary_df)
    ) == collect_sorted_tuples(df)


def test_narrowing_downcasts_types_and_preserves_values(spark, tmp_path):
    df = spark.range(2).selectExpr(
        "id * 255 - 128 a", "id * 128 b", "id / 2 c", "id / 10 d"
    )
    write_narrowed_table(df, str(tmp_path))
    narrowed_df = stored(spark, tmp_path / "narrowed")
    assert [dtype for _, dtype in narrowed_df.dtypes] == [
        "tinyint",
        "smallint",
        "float",
        "double",
    ]
    assert collect_sorted_tuples(narrowed_df) == collect_sorted_tuples(df)


@pytest.mark.parametrize(
    ("file_format", "layout"),
    [("json", "{}\n\n{}\n"), ("json-array", "[\n  {},\n  {}\n]")],
)
def test_migration_preserves_undeclared_json_fields(
    spark, tmp_path, file_format, layout
):
    records = '{"a": 1, "b": "lost?", "B": 1, "B": [2.50]}', '{"a": 2}'
    (tmp_path / "in.json").write_text(layout.format(*records))
    dataset = TextDataset(
        "things", str(tmp_path / "in.json"), file_format, {"a": "int"}
    )
    job = Migration(spark, [dataset], str(tmp_path))
    assert collect_sorted_tuples(
        job.run(), "target_rows", "column_count", "values_match"
    ) == [(2, 2, True)]
    migrated_df = job.target(dataset).read().selectExpr("a", "to_json(other_fields)")
    actual = {
        a: other_fields and json.loads(other_fields)
        for a, other_fields in migrated_df.collect()
    }
    assert actual == {1: {"b": "lost?", "B": [2.5]}, 2: None}

    # Corrupt the same file by adding trailing text after the last record.
    (tmp_path / "in.json").write_text(layout.format(*records).strip() + " x]")
    with pytest.raises(Exception, match="no JSON"):
        job.run()


def test_migration_mismatch_fails_run_and_preserves_existing_table(
    spark, tmp_path, monkeypatch
):
    source_path = tmp_path / "in.csv"
    source_path.write_text("a\n1\n")
    dataset = TextDataset("things", str(source_path), "csv", {"a": "int"})
    job = Migration(spark, [dataset], str(tmp_path))
    job.target(dataset).replace(spark.range(7, 8))
    monkeypatch.setattr(
        migration, "back_up", lambda *_: source_path.write_text("a\n2\n")
    )
    with pytest.raises(MigrationMismatchError):
        job.run()
    assert collect_sorted_tuples(job.target(dataset).read()) == [(7,)]
    assert stages(spark, tmp_path)[-2:] == [("convert", "FAILED"), ("run", "FAILED")]
