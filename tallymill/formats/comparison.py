"""Benchmark file formats and codecs on a real table for size, speed and data loss.

Benchmarks run sequentially so that they do not affect each other's timings, and each temporary
copy is deleted before the next is written.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import MONEY, money_sum
from tallymill.operators.profile import null_cells
from tallymill.operators.reshape import union_by_name
from tallymill.plans.scratch import materialize, temporary_folder
from tallymill.plans.tuning import timed
from tallymill.sources import files
from tallymill.sources.formats import build_file_reader, write_files
from tallymill.sources.stored import StoredTable
from tallymill.sources.tables import create_literal_df

CODECS = {
    "csv": ("none", "gzip", "bzip2"),
    "json": ("none", "gzip"),
    "parquet": ("snappy", "gzip", "lz4", "zstd"),
}


def _write_and_read_back(
    df: DataFrame, path: str, file_format: str, **options: str
) -> DataFrame:
    """Write `df` to `path` and lazily read it back with the same schema."""
    write_files(df, path, file_format, **options)
    return build_file_reader(df.sparkSession, file_format).schema(df.schema).load(path)


def compare_codecs(
    df: DataFrame, control_column: str, codecs: Mapping[str, Sequence[str]] = CODECS
) -> DataFrame:
    """Benchmark writing and reading `df`, returning one row per format and codec.

    The row count, null count and monetary control total are computed on the data read back.
    `compression_ratio` is relative to the first benchmark, which is uncompressed CSV by default.
    """
    spark = df.sparkSession
    control_totals = [
        F.count("*").alias("row_count"),
        null_cells(df.columns).alias("null_cells"),
        money_sum(control_column).alias(f"{control_column}_total"),
    ]

    def benchmark_codec(file_format: str, codec: str) -> dict[str, object]:
        with temporary_folder(spark) as temp_dir:
            path = f"{temp_dir}/copy"
            copy_df, write_seconds = timed(
                lambda: _write_and_read_back(df, path, file_format, compression=codec)
            )
            totals, read_seconds = timed(copy_df.agg(*control_totals).first)
            size_bytes = files.get_data_size_bytes(spark, path)
        return {
            "file_format": file_format,
            "codec": codec,
            **totals.asDict(),
            "size_bytes": size_bytes,
            "write_seconds": write_seconds,
            "read_seconds": read_seconds,
        }

    results = [
        benchmark_codec(file_format, codec)
        for file_format in codecs
        for codec in codecs[file_format]
    ]
    schema = (
        "file_format string, codec string, row_count bigint, null_cells bigint, "
        f"{control_column}_total {MONEY}, size_bytes bigint, "
        "write_seconds double, read_seconds double"
    )
    return create_literal_df(spark, results, schema).withColumns(
        {
            "compression_ratio": F.try_divide(
                F.lit(results[0]["size_bytes"]), "size_bytes"
            ),
            "size_rank": F.rank().over(Window.orderBy("size_bytes")),
        }
    )


def best_choices(comparison_df: DataFrame) -> DataFrame:
    """Return one row with the best format/codec pairs by size, write time and read time."""
    format_codec = F.concat_ws("/", "file_format", "codec")
    return comparison_df.agg(
        F.min_by(format_codec, "size_bytes").alias("smallest"),
        F.min_by(format_codec, "write_seconds").alias("fastest_write"),
        F.min_by(format_codec, "read_seconds").alias("fastest_read"),
    )


def run_codec_comparison(
    df: DataFrame, control_column: str, output_dir: str
) -> DataFrame:
    """Run `compare_codecs`, write the JSON `best_choices`, and return the comparison."""
    comparison_df = compare_codecs(df, control_column)
    report_table = StoredTable(df.sparkSession, f"{output_dir}/best_choices", "json")
    report_table.replace(best_choices(comparison_df))
    return comparison_df


def compare_queries(
    df: DataFrame,
    queries: Mapping[str, Callable[[DataFrame], DataFrame]],
    file_formats: Sequence[str] = tuple(CODECS),
) -> DataFrame:
    """Run each query on a copy of `df` in each format and return the results with `query_seconds`.

    Timings include both computing and materialising the result, since results may be large.
    """

    def benchmark_query(copy_df: DataFrame, file_format: str, name: str) -> DataFrame:
        result_df, seconds = timed(
            partial(materialize, queries[name](copy_df), "answer")
        )
        metadata = {
            "file_format": file_format,
            "query_name": name,
            "query_seconds": seconds,
        }
        return result_df.withColumns(
            {key: F.lit(value) for key, value in metadata.items()}
        )

    result_dfs = []
    for file_format in file_formats:
        with temporary_folder(df.sparkSession) as temp_dir:
            copy_df = _write_and_read_back(df, f"{temp_dir}/copy", file_format)
            result_dfs += [
                benchmark_query(copy_df, file_format, name) for name in queries
            ]
    return union_by_name(result_dfs)
