"""Versioned output tables with atomic writes.

Spark's overwrite mode deletes a table before it writes the new rows, so a failed load loses the
old data and a table cannot be rebuilt from itself. Here every write goes to a new directory,

    <path>/0000000003-full-0/    a full snapshot, from `replace`
    <path>/0000000004-add-1/     appended rows, from the second attempt at an `append`

and is committed only once its schema file exists. Nothing is ever deleted: `superseded` lists the
directories that are safe to clean up. A table supports one writer at a time and any number of
readers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.plans.together import run_concurrently
from tallymill.sources import files
from tallymill.sources.formats import build_file_reader, write_files

_SCHEMA_FILE = "_schema.json"
_ADDED, _FULL = "add", "full"


class _Commit(NamedTuple):
    """A committed write. A full snapshot sorts after an append of the same version."""

    version: int
    kind: str
    folder: str

    @classmethod
    def of(cls, commit_dir: str) -> Self:
        """Parse a commit from its directory name."""
        version, kind, _ = commit_dir.rpartition("/")[2].split("-")
        return cls(int(version), kind, commit_dir)


class StagedWrite(NamedTuple):
    """An uncommitted write whose `rows` can be validated before they are visible to readers."""

    folder: str
    rows: DataFrame

    def publish(self) -> DataFrame:
        """Commit the staged rows to the table and return them."""
        path = f"{self.folder}/{_SCHEMA_FILE}"
        files.write_json_file(
            self.rows.sparkSession, path, self.rows.schema.jsonValue()
        )
        return self.rows


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored in its own directory as Parquet, CSV or JSON Lines.

    Reads that filter on the `partition_by` columns benefit from partition pruning.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 if there are no commits."""
        newest_first = reversed(files.glob_paths(self.spark, self.path, "*"))
        commit_dirs = (
            path
            for path in newest_first
            if files.glob_paths(self.spark, path, _SCHEMA_FILE)
        )
        return next((_Commit.of(commit_dir).version for commit_dir in commit_dirs), -1)

    def folders(self, before: int | None = None) -> list[str]:
        """Return the active data directories, either now or just before version `before`."""
        commits = [
            commit
            for commit in self._parts()
            if before is None or commit.version < before
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == _FULL), default=0
        )
        return [commit.folder for commit in commits[start:]]

    def superseded(self) -> list[str]:
        """Return the commit directories that neither the current nor the previous version uses.

        The previous version is retained because active readers or a replayed batch may need it.
        """
        commits = self._parts()
        retained_dirs = {
            *self.folders(),
            *self.folders(before=commits[-1].version if commits else 0),
        }
        return [
            commit.folder for commit in commits if commit.folder not in retained_dirs
        ]

    def read_if_present(self, before: int | None = None) -> DataFrame | None:
        """Read the table as of now or just before version `before`; None if it had no commits."""
        commit_dirs = self.folders(before)
        return self._load(commit_dirs) if commit_dirs else None

    def read_latest_write(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        return self._load(self.folders()[-1:])

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        df = self.read_if_present()
        if df is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return df

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with `rows`, which may derive from it, and return them as stored.

        Writes are idempotent per `version`, such as a streaming batch ID: a repeat is a no-op.
        """
        return self._write(rows, _FULL, version)

    def prepare_replacement(self, rows: DataFrame) -> StagedWrite:
        """Stage an overwrite without committing it; publish the result to complete the `replace`."""
        output_dir, _ = self._place(_FULL, self.version() + 1)
        return self._draft(rows, output_dir)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append `rows` to the table and return them as stored. `version` works as in `replace`."""
        return self._write(rows, _ADDED, version)

    def compact(self, rows: DataFrame) -> DataFrame:
        """Compact the table into one snapshot of the equivalent `rows`, keeping its version."""
        return self._write(rows, _FULL, self.version())

    def _parts(self) -> list[_Commit]:
        schema_files = files.glob_paths(self.spark, self.path, f"*/{_SCHEMA_FILE}")
        return sorted(_Commit.of(path.rpartition("/")[0]) for path in schema_files)

    def _place(self, kind: str, version: int) -> tuple[str, bool]:
        """Return the version's committed directory and True, or an unused one and False.

        Avoids listing the directories of other versions.
        """
        for attempt in count():
            dir_name = f"{version:010d}-{kind}-{attempt}"
            dir_exists = bool(files.glob_paths(self.spark, self.path, dir_name))
            if not dir_exists or files.glob_paths(
                self.spark, self.path, f"{dir_name}/{_SCHEMA_FILE}"
            ):
                return f"{self.path}/{dir_name}", dir_exists

    def _write(self, rows: DataFrame, kind: str, version: int | None) -> DataFrame:
        output_dir, is_committed = self._place(
            kind, self.version() + 1 if version is None else version
        )
        return (
            self._load([output_dir])
            if is_committed
            else self._draft(rows, output_dir).publish()
        )

    def _draft(self, rows: DataFrame, output_dir: str) -> StagedWrite:
        write_files(
            rows, output_dir, self.file_format, self.partition_by, **self.write_options
        )
        return StagedWrite(output_dir, self._load([output_dir], rows.schema))

    def _load(
        self, data_dirs: list[str], schema: StructType | None = None
    ) -> DataFrame:
        if schema is None:
            schema_json = files.read_json_file(
                self.spark, f"{data_dirs[-1]}/{_SCHEMA_FILE}"
            )
            schema = StructType.fromJson(schema_json)
        # Each write has its own partition directories, which Spark would reject as conflicting.
        reader = build_file_reader(
            self.spark, self.file_format, ignoreInvalidPartitionPaths="true"
        )
        return reader.schema(schema).load(data_dirs)


def stage_tables(
    spark: SparkSession, replacements: Sequence[tuple[StoredTable, DataFrame]]
) -> list[StagedWrite]:
    """Stage overwrites of several tables concurrently, without committing any of them."""
    writes = [partial(table.prepare_replacement, df) for table, df in replacements]
    return run_concurrently(spark, writes)


def overwrite_tables(
    spark: SparkSession, replacements: Sequence[tuple[StoredTable, DataFrame]]
) -> list[DataFrame]:
    """Overwrite several tables. If staging fails for any of them, no table changes."""
    return [
        staged_write.publish() for staged_write in stage_tables(spark, replacements)
    ]
