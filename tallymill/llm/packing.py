"""Pack tokenized documents into training sequences using best-fit vector bin packing.

`chunk_documents` tokenizes and splits documents, `pack_chunks` assigns each chunk to a sequence,
and `assemble_sequences` concatenates the token ids of each sequence.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import workers
from tallymill.llm.tokens import Encoding, prepare_for_encoding
from tallymill.llm.workers import Batches
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.plans.scratch import materialize


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, document chunks and attention cost.

    A chunk attends only to itself, so its cost is its length squared. The default attention limit
    is the cost of one full-length chunk. A chunk that exceeds a lower limit gets its own sequence.
    `weights` penalise the unused fraction of each limit when scoring a fit; the default aims to
    minimise the sequence count and uses the chunk and attention limits as tie-breakers.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if self.limits().min() < 1:
            raise ValueError("every capacity must be positive")

    def limits(self) -> np.ndarray:
        """Return the capacity vector of an empty sequence."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    def demand(self, length: int) -> np.ndarray:
        """Return the capacity consumed by a chunk of the given length."""
        return np.minimum([length, 1, length**2], self.limits())


def chunk_documents(
    documents: DataFrame, encoding: Encoding, max_tokens: int
) -> DataFrame:
    """Tokenize each `text` into chunks with `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `max_tokens` are split; the first chunk holds the remainder and the
    rest are full-length. `piece` is the zero-based chunk index, and `ids` holds little-endian
    unsigned 32-bit integers. Rows with null or duplicate ids are separate documents. Null or empty
    text produces one chunk containing only the end token. Other columns are ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return workers.map_batches(
        prepare_for_encoding(documents),
        partial(_chunk_batches, encoding, max_tokens),
        schema,
    )


def _chunk_batches(encoding: Encoding, max_tokens: int, batches: Batches) -> Batches:
    for doc_ids, token_ids, offsets in encoding.encode(batches):
        doc_sizes = np.diff(offsets)
        chunk_counts = -(-doc_sizes // max_tokens)
        doc_idx = np.repeat(np.arange(len(doc_sizes)), chunk_counts)
        chunk_idx = (
            np.arange(len(doc_idx)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_idx]
        )
        start = np.maximum(
            0, doc_sizes[doc_idx] - (chunk_counts[doc_idx] - chunk_idx) * max_tokens
        )
        bounds = np.append(offsets[doc_idx] + start, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": np.diff(bounds),
                "ids": workers.to_binary_array(token_ids, bounds).cast(pa.binary()),
            }
        )


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    group_size: int = 20_000,
) -> DataFrame:
    """Pack chunks by `length`, adding a `sequence_id` and a contiguous `offset` in that sequence.

    Existing columns with those names are replaced and all others are kept. Duplicate rows are
    separate chunks, and empty input returns no rows. The job fails if a length is null or outside
    the range 1 to `capacity.tokens`.

    Full-length chunks already fill a sequence and skip the shuffle. The rest are sorted by length
    and distributed round-robin into groups of at most `group_size`, so each group matches the
    corpus's length distribution and packs almost as efficiently as the whole corpus would. Only
    lengths are sent to the packer, not the row payloads.
    """
    spark = chunks.sparkSession
    length = F.col("length").cast("long")
    length_error = F.raise_error(
        F.lit(f"a piece must have 1 to {capacity.tokens} tokens")
    )
    numbered = chunks.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("piece_no"),
        F.when(length.between(1, capacity.tokens), length)
        .otherwise(length_error)
        .alias("length"),
        F.struct("*").alias("given"),
    )
    materialized = materialize(numbered, "pieces")
    full_chunks = materialized.filter(length == capacity.tokens)
    short_chunks = materialized.filter(length < capacity.tokens)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(POSITION)
        sequences, offsets = best_fit(group["length"].to_numpy(), capacity)
        # Use the `piece_no` of each sequence's first chunk as its id.
        sequence_ids = group["piece_no"].filter(offsets == 0).take(sequences)
        return pa.table(
            {
                "piece_no": group["piece_no"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    workers.ship_library(spark)
    sorted_chunks = order_rows(
        short_chunks.drop("given"), [F.desc("length"), "piece_no"]
    )
    n_groups = max(1, math.ceil(sorted_chunks.count / group_size))
    assignments = (
        sorted_chunks.rows.withColumn("group", F.col(POSITION) % n_groups)
        .groupBy("group")
        .applyInArrow(pack_group, "piece_no long, sequence_id long, offset long")
    )
    packed = short_chunks.join(assignments, "piece_no").select(
        "given.*", "sequence_id", "offset"
    )
    return packed.union(
        full_chunks.select("given.*", "piece_no", F.lit(0).cast("long"))
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence index and offset. `lengths` must be in descending order.

    Each chunk is assigned to the open sequence that satisfies all three limits and leaves the
    smallest weighted residual norm, with ties going to the oldest. If none fits, a new sequence is
    opened. Adding a chunk only lowers a sequence's norm, so it remains the best fit for that length
    until full, and all chunks of the same length can be assigned in one step.
    """
    scale = np.array(capacity.weights) / capacity.limits()
    residual = np.tile(capacity.limits(), (len(lengths), 1))
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for start, count in zip(
        *np.unique(-lengths, return_index=True, return_counts=True)[1:]
    ):
        demand = capacity.demand(lengths[start])
        feasible = np.flatnonzero((residual[:n_open] >= demand).all(axis=1))
        norms = np.square((residual[feasible] - demand) * scale).sum(axis=1)
        candidates = np.append(
            feasible[np.argsort(norms, kind="stable")], n_open + np.arange(count)
        )
        free_slots = (residual[candidates] // demand).min(axis=1)
        slots_before = np.cumsum(free_slots) - free_slots
        n_assigned = np.clip(count - slots_before, 0, free_slots)
        assignments = np.repeat(candidates, n_assigned)
        rank = np.arange(count) - np.repeat(slots_before, n_assigned)
        sequences[start : start + count] = assignments
        offsets[start : start + count] = (
            capacity.tokens - residual[assignments, 0] + rank * demand[0]
        )
        residual[candidates] -= np.outer(n_assigned, demand)
        n_open = max(n_open, assignments.max() + 1)
    return sequences, offsets


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids` and chunk `doc_ids` and `lengths`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
