"""A tokenized corpus as flat binary files that a training loop can memory-map.

A folder holds shards in ascending `doc_id` order, each made of three files under `shards/`:

- `<name>.bin`: the concatenated token ids as little-endian unsigned integers, 2 bytes each if all
  of the tokenizer's ids fit, otherwise 4;
- `<name>.idx`: little-endian unsigned 64-bit token offsets, one per document and one for the end;
- `<name>.docs`: the document ids, as an Arrow stream.

The Parquet table `manifest` is written last. It lists the valid shards, each with the cumulative
document and token counts of the preceding shards, which map shard offsets to corpus positions.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm import workers
from tallymill.llm.tokens import ID_TYPE, Encoding, prepare_for_encoding
from tallymill.llm.workers import Batches
from tallymill.sources import files

OFFSET_TYPE = np.dtype("<u8")

_SHARD_SCHEMA = "shard long, name string, id_bytes long, documents long, tokens long"
_DOC_ID_SCHEMA = pa.schema({"doc_id": pa.int64()})
_TOKENS_PER_BATCH = 2 << 20


def write_token_files(
    documents: DataFrame, folder: str, encoding: Encoding
) -> DataFrame:
    """Tokenize the `doc_id` and `text` rows into a new folder, and return its manifest.

    Every row is a document, including duplicates. Null ids sort last, and rows with the same id
    are ordered by a hash of their text. Null or empty text encodes to just the end id, and text is
    never truncated. Empty input produces an empty manifest. Other columns are ignored.

    A single shuffle range-partitions by id, and each task streams its partition into one shard.
    """
    spark = documents.sparkSession
    folder = workers.resolve_new_dir(spark, folder)
    id_bytes = 2 if encoding.largest_id() < 2**16 else 4
    sort_keys = [F.asc_nulls_last("doc_id"), "content"]
    partitioned_df = (
        prepare_for_encoding(documents)
        # The source partition id lets a range boundary split any number of identical rows.
        .withColumns({"content": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards_df = workers.map_batches(
        partitioned_df, partial(_write_shard, folder, encoding, id_bytes), _SHARD_SCHEMA
    )
    # An unpartitioned window is safe here: there is only one row per shuffle partition.
    cumulative_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base_offsets = {
        "document_base": F.sum("documents").over(cumulative_window)
        - F.col("documents"),
        "token_base": F.sum("tokens").over(cumulative_window) - F.col("tokens"),
    }
    shards_df.withColumns(base_offsets).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per shard: `shard`, `name`, `id_bytes`, `documents`, `tokens`, base offsets."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width on disk. The job
    fails if a shard's files do not match the manifest.
    """
    shards_df = workers.repartition_per_file(read_manifest(spark, folder))
    read_fn = partial(_read_shards, files.qualify_path(spark, folder))
    return workers.map_batches(
        shards_df, read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    folder: str, encoding: Encoding, id_bytes: int, batches: Batches
) -> Batches:
    encoded = encoding.encode(batches)
    if (first_batch := next(encoded, None)) is None:
        return
    name = workers.new_file_name()
    num_docs = 0
    num_tokens = 0
    with (
        workers.create_file(f"{folder}/shards/{name}.bin") as id_file,
        workers.create_file(f"{folder}/shards/{name}.idx") as offset_file,
        workers.create_file(f"{folder}/shards/{name}.docs") as doc_file,
        pa.ipc.new_stream(doc_file, _DOC_ID_SCHEMA) as doc_stream,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for doc_ids, token_ids, offsets in chain([first_batch], encoded):
            id_file.write(token_ids.astype(f"<u{id_bytes}"))
            offset_file.write((num_tokens + offsets[1:]).astype(OFFSET_TYPE))
            doc_stream.write(pa.record_batch([doc_ids], _DOC_ID_SCHEMA))
            num_docs, num_tokens = num_docs + len(doc_ids), num_tokens + len(token_ids)
    shard = {
        "shard": TaskContext.get().partitionId(),
        "name": name,
        "id_bytes": id_bytes,
    }
    yield pa.RecordBatch.from_pylist(
        [{**shard, "documents": num_docs, "tokens": num_tokens}]
    )


def _read_shards(folder: str, batches: Batches) -> Batches:
    for shard in workers.iter_rows(batches):
        yield from _read_shard(f"{folder}/shards/{shard['name']}", shard)


def _read_shard(path_prefix: str, shard: dict) -> Batches:
    with (
        workers.open_file(f"{path_prefix}.bin") as id_file,
        workers.open_file(f"{path_prefix}.idx") as offset_file,
        workers.open_file(f"{path_prefix}.docs") as doc_file,
    ):
        doc_ids = pa.ipc.open_stream(doc_file).read_all()["doc_id"].combine_chunks()
        offsets = np.frombuffer(offset_file.read_buffer(), OFFSET_TYPE).astype(np.int64)
        lengths = np.diff(offsets)
        id_bytes = shard["id_bytes"]
        if not (
            len(doc_ids) == len(lengths) == shard["documents"]
            and id_file.size() == offsets[-1] * id_bytes == shard["tokens"] * id_bytes
        ):
            raise OSError(f"the files of {path_prefix} do not match the manifest")
        for rows in workers.slice_by_size(lengths, _TOKENS_PER_BATCH):
            batch_offsets = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            token_ids = np.frombuffer(
                id_file.read_buffer(batch_offsets[-1] * id_bytes), f"<u{id_bytes}"
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": shard["token_base"] + offsets[rows],
                    "n_tokens": lengths[rows],
                    "ids": workers.to_binary_array(
                        token_ids.astype(ID_TYPE), batch_offsets
                    ).cast(pa.binary()),
                }
            )
