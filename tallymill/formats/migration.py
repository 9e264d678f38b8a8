"""Migrate CSV and JSON datasets to Parquet, with a plan, backups, validation and a report."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.formats.backup import back_up
from tallymill.plans.runlog import Metrics, LoggedRun
from tallymill.plans.together import run_concurrently
from tallymill.sources import files
from tallymill.sources.formats import CsvPath, read_csv_with_header
from tallymill.sources.json_records import OTHER_FIELDS, read_json_records
from tallymill.sources.schemas import Columns
from tallymill.sources.stored import StagedWrite, StoredTable, stage_tables
from tallymill.sources.tables import create_literal_df

CODEC = "snappy"

_REPORT_SCHEMA = (
    "dataset string, source_format string, source_rows bigint, target_rows bigint, "
    "column_count int, null_cells bigint, counts_match boolean, values_match boolean, "
    "source_bytes bigint, target_bytes bigint"
)


class MigrationMismatchError(RuntimeError):
    """Raised when a converted dataset differs from its source."""


@dataclass(frozen=True)
class TextDataset:
    """A file or directory of 'csv' (with header), 'json' (lines) or 'json-array' (one per file).

    Undeclared data is preserved: extra CSV columns are read as strings, and any extra JSON fields
    go into the `other_fields` map. `options` are passed to Spark's parser.
    """

    name: str
    path: CsvPath
    file_format: str
    columns: Columns
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset with its declared column types."""
        if self.file_format == "csv":
            return read_csv_with_header(spark, self.path, self.columns, **self.options)
        if self.file_format not in ("json", "json-array"):
            raise ValueError(f"unknown format: {self.file_format}")
        is_json_array = self.file_format == "json-array"
        return read_json_records(
            spark, str(self.path), self.columns, is_json_array, **self.options
        )


@dataclass(frozen=True)
class Migration:
    """Migrates datasets to `<output_dir>/tables/<name>` without modifying the sources."""

    spark: SparkSession
    datasets: Sequence[TextDataset]
    output_dir: str

    def target(self, dataset: TextDataset) -> StoredTable:
        """Return the target Parquet table for a dataset."""
        path = f"{self.output_dir}/tables/{dataset.name}"
        return StoredTable(self.spark, path, write_options={"compression": CODEC})

    def run(self, run_id: str | None = None) -> DataFrame:
        """Analyse, plan, back up, convert and validate; return one report row per dataset.

        Conversion starts only after every backup is verified. If any converted dataset differs
        from its source, MigrationMismatchError is raised and no table is published. The plan and
        validation results are written to `documents`, and the JSON report to `migration_report`.
        """
        with LoggedRun(self.spark, self.output_dir, run_id) as run:
            analysis = run.stage("analyse", lambda: self._for_each(self._analyse))
            run.stage("plan", lambda: self._document("plan", self._plan(analysis)))
            run.stage("back_up", lambda: self._for_each(self._back_up))
            results = run.stage("convert", lambda: self._convert_and_validate(analysis))
            source_bytes = F.col("source_bytes")
            target_bytes = F.col("target_bytes")
            report_df = create_literal_df(
                self.spark, results.values(), _REPORT_SCHEMA
            ).withColumns(
                {
                    "compression_ratio": F.try_divide(source_bytes, target_bytes),
                    "savings_percent": 100
                    * (1 - F.try_divide(target_bytes, source_bytes)),
                }
            )
            table = StoredTable(
                self.spark, f"{self.output_dir}/migration_report", "json"
            )
            return table.replace(report_df)

    def _for_each(self, step: Callable[[TextDataset], Metrics]) -> Metrics:
        results = run_concurrently(
            self.spark, [partial(step, dataset) for dataset in self.datasets]
        )
        return {dataset.name: result for dataset, result in zip(self.datasets, results)}

    def _document(self, kind: str, content: Metrics) -> Metrics:
        path = f"{self.output_dir}/documents/{kind}-{uuid.uuid4().hex[:12]}.json"
        files.write_json_file(self.spark, path, content)
        return {"path": path}

    def _analyse(self, dataset: TextDataset) -> Metrics:
        profile = _profile_dataset(dataset.read(self.spark))
        if (
            dataset.file_format != "csv"
            and profile["nulls"][OTHER_FIELDS] == profile["rows"]
        ):
            for metric in ("types", "nulls", "fields"):
                del profile[metric][OTHER_FIELDS]
        return {
            "bytes": files.get_data_size_bytes(self.spark, str(dataset.path)),
            "contents": profile,
        }

    def _plan(self, analysis: Metrics) -> Metrics:
        steps = [
            {
                "dataset": dataset.name,
                "source": dataset.path,
                "target": self.target(dataset).path,
                "target_format": f"parquet/{CODEC}",
                "analysis": analysis[dataset.name],
            }
            for dataset in self.datasets
        ]
        return {"phases": ["back_up", "convert", "validate"], "datasets": steps}

    def _back_up(self, dataset: TextDataset) -> Metrics:
        backup_dir = f"{self.output_dir}/backups/{dataset.name}-{uuid.uuid4().hex[:12]}"
        return {
            "folder": backup_dir,
            "files": back_up(self.spark, str(dataset.path), backup_dir),
        }

    def _convert_and_validate(self, analysis: Metrics) -> Metrics:
        pending_writes = []
        for dataset in self.datasets:
            df = dataset.read(self.spark)
            has_other_fields = (
                OTHER_FIELDS in analysis[dataset.name]["contents"]["types"]
            )
            pending_writes.append(
                (
                    self.target(dataset),
                    df if has_other_fields else df.drop(OTHER_FIELDS),
                )
            )
        staged_writes = dict(zip(analysis, stage_tables(self.spark, pending_writes)))
        results = self._for_each(
            lambda dataset: self._validate(
                dataset, analysis[dataset.name], staged_writes[dataset.name]
            )
        )
        self._document("validation", results)
        if mismatched := [
            name for name, result in results.items() if not result["values_match"]
        ]:
            raise MigrationMismatchError(
                f"differing from their sources: {', '.join(mismatched)}"
            )
        for staged in staged_writes.values():
            staged.publish()
        return results

    def _validate(
        self, dataset: TextDataset, analysis: Metrics, staged: StagedWrite
    ) -> Metrics:
        source = analysis["contents"]
        target = _profile_dataset(staged.rows)
        return {
            "dataset": dataset.name,
            "source_format": dataset.file_format,
            "source_rows": source["rows"],
            "target_rows": target["rows"],
            "column_count": len(target["types"]),
            "null_cells": sum(target["nulls"].values()),
            "counts_match": all(
                source[key] == target[key] for key in ("rows", "types", "fields")
            ),
            "values_match": source == target,
            "source_bytes": analysis["bytes"],
            "target_bytes": files.get_data_size_bytes(self.spark, staged.folder),
        }


def _profile_dataset(rows: DataFrame) -> Metrics:
    """Return row count, types, null counts, map entry counts and an order-independent checksum."""
    columns = {name: rows[index] for index, name in enumerate(rows.columns)}
    map_columns = [name for name, dtype in rows.dtypes if dtype.startswith("map<")]
    # Maps and VARIANTs cannot be hashed directly, so serialise them to JSON first.
    needs_json = {
        name: "map<" in dtype or "variant" in dtype for name, dtype in rows.dtypes
    }
    hash_inputs = [
        F.to_json(col) if needs_json[name] else col for name, col in columns.items()
    ]
    row_count, checksum, non_null_counts, map_entry_counts = rows.agg(
        F.count("*"),
        F.sum(F.hash(*hash_inputs)),
        F.array(*map(F.count, columns.values())),
        F.array(
            *[
                F.sum(F.greatest(F.size(columns[name]), F.lit(0)))
                for name in map_columns
            ]
        ),
    ).first()
    return {
        "rows": row_count,
        "types": dict(rows.dtypes),
        "nulls": {
            name: row_count - non_null
            for name, non_null in zip(columns, non_null_counts)
        },
        "fields": dict(zip(map_columns, map_entry_counts)),
        "checksum": checksum,
    }
