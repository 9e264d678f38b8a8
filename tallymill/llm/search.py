"""Exact BM25 search over a sharded inverted index, merging the per-shard results.

An index is a directory containing the shards' Parquet files, a `shards` manifest of valid shards,
and a `terms` table of corpus-wide document frequencies. Every shard is scored with these global
statistics, so merging the per-shard top k gives the exact global top k.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.numbers import or_zero
from tallymill.llm import workers
from tallymill.llm.corpus import null_to_empty
from tallymill.llm.wand import Bm25, Shard, build_inverted_index, merge
from tallymill.llm.workers import Batches
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize, new_scratch_dir
from tallymill.sources import files
from tallymill.sources.tables import create_literal_df

# A term is a lowercased sequence of letters, combining marks and digits.
TERM = r"[\p{L}\p{M}\p{N}]+"

_SHARD_SCHEMA = "name string, documents long, length long"
_TERM_SCHEMA = "term string, frequency long"
_HIT_SCHEMA = "query_id long, doc_id long, score double"
_QUERY_LOCATION_SCHEMA = "block string, position long, query_id long"
_QUERIES_PER_BLOCK = 10_000
_TERMS_PER_BLOCK = 1_200_000
# Each task merges several shards, so a query is evaluated once per group instead of per shard.
_SHARDS_PER_TASK = 4
_TERMS_PER_TASK = 14_000_000
_POSTINGS_BATCH_SIZE = 1_024
_WAVE_GROWTH = 3


class _IndexMetadata(NamedTuple):
    """The index location and corpus-wide parameters a task needs to score a shard."""

    folder: str
    mean_length: float
    bm25: Bm25


def extract_terms(text: ColumnOrName) -> Column:
    """Tokenize the full text into terms, keeping duplicates. Null gives an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(TERM), 0)


def build_index(
    documents: DataFrame, folder: str, shard_terms: int = 4_000_000
) -> None:
    """Build an inverted index of all (`doc_id`, `text`) rows in a new directory.

    Rows with null or duplicate ids are indexed as separate documents. Null or empty text counts
    toward the statistics but never matches. Empty input gives an empty index; other columns are
    ignored.

    Each task indexes its own input in shards of about `shard_terms` terms. This avoids shuffling
    text or postings and prevents skew from frequent terms.
    """
    spark = documents.sparkSession
    folder = workers.resolve_new_dir(spark, folder)
    tokenized_df = documents.select(
        F.col("doc_id").cast("long"), extract_terms("text").alias("terms")
    )
    manifest = workers.map_batches(
        tokenized_df, partial(_write_shards, folder, shard_terms), _SHARD_SCHEMA
    )
    manifest.write.parquet(f"{folder}/shards")
    shards = workers.repartition_per_file(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    )
    shard_frequencies = workers.map_batches(
        shards, partial(_read_frequencies, folder), _TERM_SCHEMA
    )
    doc_frequencies = shard_frequencies.groupBy("term").agg(
        F.sum("frequency").alias("frequency")
    )
    doc_frequencies.write.parquet(f"{folder}/terms")


def search(
    queries: DataFrame, folder: str, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top k hits (`rank`, `doc_id`, `score`) for each (`query_id`, `text`) query.

    A query is the set of distinct terms in its text, each weighted by its IDF,
    ln(1 + (N - df + 0.5) / (df + 0.5)). Scores are rounded to six decimals, and ties are broken by
    ascending id, nulls last. Only documents containing a query term match, so a query can have
    fewer than k hits, and null text has none. Rows with the same `query_id`, including null, are
    merged into one query. Other columns are ignored.

    Shards are searched in waves of increasing size, by tasks that stream the stored queries in
    blocks. A query's current k-th best hit is the threshold for the next wave, which prunes more
    aggressively and returns only hits that outrank it. The number of hits to merge therefore grows
    logarithmically with the shard count. Queries are written once, and only their thresholds are
    shuffled between waves.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    folder = files.qualify_path(spark, folder)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    corpus_size, total_length = shards.agg(
        or_zero(F.sum("documents")), F.sum("length")
    ).first()
    index = _IndexMetadata(
        folder, total_length / corpus_size if total_length else 1.0, bm25
    )
    weighted_queries = _weight_query_terms(
        queries, spark.read.schema(_TERM_SCHEMA).parquet(f"{folder}/terms"), corpus_size
    )
    query_folder = files.qualify_path(spark, new_scratch_dir(spark, "queries"))
    query_locations = _store_queries(weighted_queries, query_folder)

    top_hits = _top_k_hits(create_literal_df(spark, [], _HIT_SCHEMA), k)
    for wave in _plan_search_waves(shards):
        threshold_folder = files.qualify_path(spark, new_scratch_dir(spark, "floors"))
        _get_score_thresholds(query_locations, top_hits, k).write.parquet(
            threshold_folder
        )
        search_func = partial(_search_shards, index, query_folder, threshold_folder, k)
        hits = workers.map_batches(wave, search_func, _HIT_SCHEMA)
        top_hits = materialize(
            _top_k_hits(hits.unionByName(top_hits.drop("rank")), k), "hits"
        )
    return top_hits


def _plan_search_waves(shards: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame of tasks per wave, where each task searches one group of shards.

    In a small wave, a group's queries are split across several tasks, indexed by `share`. Shards
    are assigned round-robin in size order to keep the groups roughly balanced.
    """
    ordered = order_rows(shards, [F.desc("length"), "name"])
    num_groups = _group_count(ordered.rows, ordered.count)
    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    start = 0
    while start < num_groups:
        end = min(num_groups, max(1, start) * _WAVE_GROWTH)
        tasks_per_group = max(1, parallelism // (end - start))
        wave = (
            ordered.rows.groupBy(_shard_group_id(num_groups))
            .agg(F.sort_array(F.collect_list("name")).alias("names"))
            .filter(F.col("group").between(start, end - 1))
            .withColumn(
                "share", F.explode(F.sequence(F.lit(0), F.lit(tasks_per_group - 1)))
            )
            .withColumn("shares", F.lit(tasks_per_group))
        )
        partition_id = (F.col("group") - start) * tasks_per_group + F.col("share")
        yield wave.repartitionById(
            (end - start) * tasks_per_group, partition_id.cast("int")
        )
        start = end


def _shard_group_id(num_groups: int) -> Column:
    return ((F.col(POSITION) - 1) % num_groups).alias("group")


def _group_count(shards: DataFrame, num_shards: int) -> int:
    """Choose a small group count such that each group fits in task memory or is a single shard."""
    total_terms = F.sum(F.col("length") + F.col("documents")).alias("terms")
    num_groups = math.ceil(num_shards / _SHARDS_PER_TASK)
    while num_groups < num_shards:
        max_terms = (
            shards.groupBy(_shard_group_id(num_groups))
            .agg(total_terms)
            .agg(F.max("terms"))
            .first()[0]
        )
        if max_terms <= _TERMS_PER_TASK:
            break
        num_groups = math.ceil(num_shards / (math.ceil(num_shards / num_groups) - 1))
    return num_groups


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top k hits per query. Spark also applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "doc_id", "score").filter(F.col("rank") <= k)


def _get_score_thresholds(
    query_locations: DataFrame, top_hits: DataFrame, k: int
) -> DataFrame:
    """Return each block's ordered queries (`askers`) with their k-th hit's score and id, if any."""
    kth_hits = (
        top_hits.filter(F.col("rank") == k)
        .drop("rank")
        .toDF("asker", "floor_id", "floor")
    )
    query_threshold = F.struct("position", "query_id", "floor", "floor_id")
    return (
        query_locations.join(
            kth_hits, F.col("query_id").eqNullSafe(F.col("asker")), "left"
        )
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(query_threshold)).alias("askers"))
    )


def _weight_query_terms(
    queries: DataFrame, doc_frequencies: DataFrame, corpus_size: int
) -> DataFrame:
    """Return the sorted `terms` and IDF `weights` of each query that has an indexed term."""
    query_terms = queries.select(
        F.col("query_id").cast("long"),
        F.explode(F.array_distinct(extract_terms("text"))).alias("term"),
    )

    def compute_idf(frequency: Column) -> Column:
        return F.log1p((corpus_size - frequency + 0.5) / (frequency + 0.5))

    return (
        skew_join(query_terms, doc_frequencies, ["term"], "inner")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_set(F.struct("term", "frequency"))).alias("found"))
        .select(
            "query_id",
            F.col("found.term").alias("terms"),
            F.transform("found.frequency", compute_idf).alias("weights"),
        )
    )


def _store_queries(queries: DataFrame, folder: str) -> DataFrame:
    """Write the queries in blocks and return the `block` and `position` of each `query_id`."""
    queries = materialize(queries, "asked")
    total_terms = queries.agg(or_zero(F.sum(F.size("weights")))).first()[0]
    partitioned_df = queries.repartition(
        total_terms // _TERMS_PER_BLOCK + 1, "query_id"
    )
    locations = workers.map_batches(
        partitioned_df, partial(_write_queries, folder), _QUERY_LOCATION_SCHEMA
    )
    return materialize(locations, "places")


def _write_queries(folder: str, batches: Batches) -> Batches:
    """Write dictionary-encoded query blocks, so a shard looks up each term once per block."""
    for batch in _rebatch_into_shards(batches, _TERMS_PER_BLOCK):
        for start in range(0, len(batch), _QUERIES_PER_BLOCK):
            block = batch.slice(start, _QUERIES_PER_BLOCK)
            encoded = block["terms"].flatten().dictionary_encode()
            weights = np.zeros(len(encoded.dictionary))
            weights[encoded.indices.to_numpy()] = block["weights"].flatten().to_numpy()
            name = _write_parts(
                folder,
                queries=pa.table(
                    {"terms": _wrap_with_list_offsets(block["terms"], encoded.indices)}
                ),
                terms=pa.table({"term": encoded.dictionary, "weight": weights}),
            )
            locations = {
                "block": pa.repeat(name, len(block)),
                "position": np.arange(len(block)),
            }
            yield pa.record_batch({**locations, "query_id": block["query_id"]})


def _read_queries(
    folder: str, block_name: str, query_slice: slice
) -> tuple[pa.ListArray, pa.ListArray]:
    """Read the terms and weights for a slice of a query block."""
    term_ids = _read_part(folder, "queries", block_name)["terms"].combine_chunks()[
        query_slice
    ]
    terms, weights = (
        column.combine_chunks()
        for column in _read_part(folder, "terms", block_name).columns
    )
    encoded = pa.DictionaryArray.from_arrays(term_ids.flatten(), terms)
    return _wrap_with_list_offsets(term_ids, encoded), _wrap_with_list_offsets(
        term_ids, weights.take(encoded.indices)
    )


def _wrap_with_list_offsets(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pc.subtract(lists.offsets, lists.offsets[0]), values
    )


def _write_shards(folder: str, shard_terms: int, batches: Batches) -> Batches:
    for batch in _rebatch_into_shards(batches, shard_terms):
        documents, postings = build_inverted_index(batch["doc_id"], batch["terms"])
        name = _write_parts(folder, documents=documents, postings=postings)
        length = int(documents["length"].to_numpy().sum())
        yield pa.RecordBatch.from_pylist(
            [{"name": name, "documents": len(batch), "length": length}]
        )


def _rebatch_into_shards(
    batches: Batches, shard_terms: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of about `shard_terms` terms.

    Each document counts as one extra term, so shards of empty documents are bounded too. Every
    shard adds per-query overhead, so a remainder under half a shard is merged into the last one.
    """
    buffer, buffer_sizes = [], []
    for batch in batches:
        sizes = batch["terms"].value_lengths().to_numpy() + 1
        for row_slice in workers.slice_by_size(sizes, shard_terms // 8):
            buffer.append(batch[row_slice])
            buffer_sizes.append(sizes[row_slice].sum())
            if sum(buffer_sizes) >= 1.5 * shard_terms:
                shard_slice = next(
                    workers.slice_by_size(np.array(buffer_sizes), shard_terms)
                )
                shard = pa.concat_batches(buffer[shard_slice])
                del buffer[shard_slice], buffer_sizes[shard_slice]
                yield shard
    if buffer:
        shard = pa.concat_batches(buffer)
        buffer.clear()
        yield shard


def _write_parts(folder: str, **parts: pa.Table) -> str:
    """Write each table to its part's subdirectory under one new file name, and return the name."""
    name = workers.new_file_name()
    for part, table in parts.items():
        with workers.create_file(f"{folder}/{part}/{name}.parquet") as file:
            pq.write_table(table, file, compression="zstd")
    return name


def _read_part(
    folder: str, part: str, name: str, columns: list[str] | None = None
) -> pa.Table:
    with workers.open_file(f"{folder}/{part}/{name}.parquet") as file:
        return pq.ParquetFile(file).read(columns, use_threads=False)


def _read_frequencies(folder: str, batches: Batches) -> Batches:
    for shard in workers.iter_rows(batches):
        yield from _read_part(
            folder, "postings", shard["name"], ["term", "frequency"]
        ).to_batches()


def _read_score_thresholds(folder: str) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield each query block's name and a batch with one threshold row per query."""
    filesystem, path = workers.resolve_filesystem(folder)
    for file_path in ds.dataset(path, filesystem=filesystem).files:
        with pq.ParquetFile(file_path, filesystem=filesystem) as file:
            for row in file.iter_batches(1, use_threads=False):
                thresholds = pa.RecordBatch.from_struct_array(row["askers"].flatten())
                yield row["block"][0].as_py(), thresholds


def _read_postings(folder: str, name: str) -> Batches:
    with workers.open_file(f"{folder}/postings/{name}.parquet") as file:
        yield from pq.ParquetFile(file).iter_batches(
            _POSTINGS_BATCH_SIZE, use_threads=False
        )


def _load(index: _IndexMetadata, shard_names: list[str]) -> Shard:
    folder = index.folder
    _release_memory()
    merged = merge(
        (_read_part(folder, "documents", name), _read_postings(folder, name))
        for name in shard_names
    )
    _release_memory()
    return Shard(*merged, index.mean_length, index.bm25)


def _release_memory() -> None:
    """Release unused memory, since Arrow and NumPy each retain freed memory the other can't use."""
    # A pool only releases memory while it is the default pool.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def _search_shards(
    index: _IndexMetadata,
    query_folder: str,
    threshold_folder: str,
    k: int,
    batches: Batches,
) -> Batches:
    for task in workers.iter_rows(batches):
        shard = None
        for block_name, thresholds in _read_score_thresholds(threshold_folder):
            query_slice = slice(
                *(
                    len(thresholds) * (task["share"] + offset) // task["shares"]
                    for offset in (0, 1)
                )
            )
            if query_slice.start < query_slice.stop:
                shard = shard or _load(index, task["names"])
                _release_memory()
                terms, weights = _read_queries(query_folder, block_name, query_slice)
                yield _hits_above_threshold(
                    shard, thresholds[query_slice], terms, weights, k
                )
        del shard
        _release_memory()


def _hits_above_threshold(
    shard: Shard,
    thresholds: pa.RecordBatch,
    terms: pa.ListArray,
    weights: pa.ListArray,
    k: int,
) -> pa.RecordBatch:
    min_scores = thresholds["floor"].fill_null(0.0).to_numpy()
    doc_indices, scores = zip(*shard.search(terms, weights, min_scores, k))
    query_indices = np.repeat(np.arange(len(thresholds)), list(map(len, doc_indices)))
    hits = (
        thresholds.select(["query_id", "floor", "floor_id"])
        .take(query_indices)
        .append_column("doc_id", shard.doc_ids.take(np.concatenate(doc_indices)))
        .append_column("score", pa.array(np.concatenate(scores)))
    )
    has_smaller_id = pc.less(hits["doc_id"], hits["floor_id"]).fill_null(
        hits["doc_id"].is_valid()
    )
    wins_tiebreak = pc.and_(pc.equal(hits["score"], hits["floor"]), has_smaller_id)
    passes_threshold = pc.or_(
        pc.greater(hits["score"], hits["floor"]), wins_tiebreak
    ).fill_null(True)
    return hits.filter(passes_threshold).select(["query_id", "doc_id", "score"])
