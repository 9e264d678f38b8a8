"""Helpers for Python workers: library distribution, bounded batches and shared file access.

Tasks that write files use unique file names and return those names as rows. Spark keeps the output
of only one attempt per task, so files from failed or speculative attempts are never referenced.
"""

import io
import posixpath
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.plans.scratch import get_shared_dir
from tallymill.sources import files

Batches = Iterable[pa.RecordBatch]

_ROWS_PER_CHUNK = 256

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors of the application."""
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_modules(
                resources.files("tallymill"), "tallymill"
            ):
                archive.writestr(name, source)
        path = f"{get_shared_dir(spark)}/tallymill-{app_id}/code-{uuid.uuid4().hex[:12]}.zip"
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(app_id)


def _iter_modules(package_dir: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def repartition_per_file(df: DataFrame) -> DataFrame:
    """Repartition a materialized file listing so that each task handles about one file."""
    return df.repartitionByRange(max(1, df.count()), *df.columns)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting in small chunks to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from `values`, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def resolve_new_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified output path, or raise FileExistsError if it already exists."""
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    return files.qualify_path(spark, output_dir)


def new_file_name() -> str:
    """Generate a file name that is unique across tasks and task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    fs, path = resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map if local and range reads otherwise."""
    fs, path = resolve_filesystem(uri)
    is_local = isinstance(fs, LocalFileSystem)
    return pa.memory_map(path) if is_local else fs.open_input_file(path)
