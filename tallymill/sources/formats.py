"""Read and write CSV, JSON, Parquet and ORC with lossless round trips.

Spark's CSV defaults trim whitespace, conflate empty strings with null and split records at quoted
line breaks. This module uses RFC 4180, with an empty field for null and `""` for an empty string.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tallymill.sources import files
from tallymill.sources.schemas import Columns, to_ddl

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_FORMAT_OPTIONS},
    "json": _TIMESTAMP_FORMAT_OPTIONS,
}
# Unquoted empty fields are always null. Setting `nullValue` to a sentinel, here made of Unicode
# noncharacters, prevents a quoted `""` from being read as null too.
_NULL_SENTINEL = chr(0xFDD0) + chr(0xFDD1)
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": _NULL_SENTINEL,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class SingleLineCsv:
    """A path to CSV files with no multiline fields, so each file can be split across tasks.

    Every job accepts this in place of a plain path, whose files are each read by a single task.
    """

    path: str

    def __str__(self) -> str:
        return self.path


CsvPath = str | SingleLineCsv


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write `rows` to a new directory, failing if it already exists."""
    write_options = {**_WRITE_OPTIONS.get(file_format, {}), **options}
    rows.write.save(
        path, file_format, partitionBy=list(partition_by) or None, **write_options
    )


def build_file_reader(
    spark: SparkSession, file_format: str, **options: str
) -> DataFrameReader:
    """Build a reader for `write_files` output. Records that violate the schema fail the job."""
    read_options = {**_READ_OPTIONS.get(file_format, {}), **options}
    return spark.read.format(file_format).options(**read_options)


def normalise_header(header: str) -> str:
    """Convert a header to snake_case, e.g. `Sub-Category` to `sub_category`."""
    return re.sub(r"[\s-]+", "_", header.strip()).lower()


def read_csv_with_header(
    spark: SparkSession,
    path: CsvPath,
    columns: Columns,
    aliases: Mapping[str, str] | None = None,
    required: tuple[str, ...] | None = None,
    **options: str,
) -> DataFrame:
    """Read a CSV file or directory, assigning types by header name regardless of column order.

    Headers are normalised and then renamed using `aliases`. Undeclared columns are kept as strings.
    All declared columns must be present, unless `required` specifies a subset.
    """
    if isinstance(path, SingleLineCsv):
        path = path.path
        options = {**options, "multiLine": "false"}
    files.require_path_exists(spark, path)
    headers = build_file_reader(spark, "csv", **options).load(path).columns
    names = [(aliases or {}).get(name, name) for name in map(normalise_header, headers)]
    missing = [
        name
        for name in (columns if required is None else required)
        if name not in names
    ]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    schema = to_ddl(
        {header: columns.get(name, "string") for header, name in zip(headers, names)}
    )
    reader = build_file_reader(spark, "csv", enforceSchema="false", **options)
    return reader.schema(schema).load(path).toDF(*names)
