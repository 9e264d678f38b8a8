"""Back up data files byte for byte on the executors, with checksum verification."""

import hashlib
import posixpath
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallymill.sources import files

_CHUNK_BYTES = 8 * 1024 * 1024


class BackupError(RuntimeError):
    """Raised when a backup is missing files or differs from its source."""


def back_up(spark: SparkSession, path: str, backup_dir: str) -> int:
    """Copy the data files at `path` to a new directory, verify checksums and return the file count.

    Each file's full source path is preserved under `backup_dir`. Files are streamed in chunks to
    bound memory use. Task retries are idempotent because they overwrite the same target files.
    """
    if files.exists(spark, backup_dir):
        raise FileExistsError(backup_dir)
    root = files.qualify_path(spark, backup_dir)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def resolve_uri(uri: str) -> tuple[FileSystem, str]:
            return FileSystem.from_uri(
                quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
            )

        def copy_and_verify(source: str, target: str) -> bool:
            source_fs, source_path = resolve_uri(source)
            target_fs, target_path = resolve_uri(target)
            target_fs.create_dir(posixpath.dirname(target_path))
            with (
                source_fs.open_input_stream(
                    source_path, compression=None
                ) as source_stream,
                target_fs.open_output_stream(
                    target_path, compression=None
                ) as target_stream,
            ):
                source_hash = hashlib.sha256()
                while chunk := source_stream.read(_CHUNK_BYTES):
                    source_hash.update(chunk)
                    target_stream.write(chunk)
            with target_fs.open_input_stream(
                target_path, compression=None
            ) as target_stream:
                return (
                    hashlib.file_digest(target_stream, "sha256").digest()
                    == source_hash.digest()
                )

        for batch in batches:
            verified = [copy_and_verify(**row) for row in batch.to_pylist()]
            yield pa.record_batch({"verified": pa.array(verified, pa.bool_())})

    path_suffix = F.regexp_replace("path", r"\A[a-z0-9]+:(//[^/]*)?", "")
    results_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("path").alias("source"),
            F.concat(F.lit(root), path_suffix).alias("target"),
        )
        .mapInArrow(copy_files, "verified boolean")
    )
    total, verified = results_df.agg(F.count("*"), F.count_if("verified")).first()
    if verified < total:
        raise BackupError(
            f"{total - verified} of {total} copies of {path} differ from the source"
        )
    return total
