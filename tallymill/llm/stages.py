"""Pipeline stages from raw documents to packed sequences, each taking (spark, docs, data_dir).

Every stage but the last returns unmodified rows with the schema of the documents table. Extra
columns are dropped, and empty input gives empty output. Operators work on narrow rows, and their
results are joined back to the text in a single join. The join key is the row's id plus a hash of
all its values, so rows with null or duplicate ids are handled independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import or_zero
from tallymill.llm import recipe
from tallymill.llm.corpus import CORPUS_TABLES
from tallymill.llm.packing import pack_chunks
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize
from tallymill.plans.sizes import fits_broadcast

_COLUMNS = list(CORPUS_TABLES["documents"])
_BITMAP_WORDS = 2**20


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as low quality based on their text and site."""
    return _drop_rejected(
        docs, recipe.run_quality_classifier(spark, _with_key_as_doc_id(docs), data_dir)
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and documents from blocked hosts."""
    return _drop_rejected(docs, recipe.apply_default_rules(_with_key_as_doc_id(docs)))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id, nulls last."""
    groups = recipe.grouped(_with_key_as_doc_id(docs))
    canonical_keys = materialize(
        groups.select(F.col("component_id").alias("key")).distinct(), "winners"
    )
    return (
        _deduplicate_rows(docs)
        .join(canonical_keys, "key", "left_semi")
        .select(*_COLUMNS)
    )


def repeat_as_mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the data mix, emitting each zero, one or two times.

    Text is never truncated, so the document that crosses a source's target is included if at least
    half of it is sampled. Documents without words are never sampled.
    """
    usage = recipe.mixed(_with_key_as_doc_id(docs)).usage().filter(F.col("taken") > 0)
    num_copies = F.round(F.col("taken") / F.col("size")).cast("int")
    sampled_keys = usage.select(
        F.explode(F.array_repeat("doc_id", num_copies)).alias("key")
    )
    sampled_keys = materialize(sampled_keys, "uses")
    return skew_join(sampled_keys, _deduplicate_rows(docs), ["key"], "inner").select(
        *_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the chunks of all rows, duplicates included, with `ids` and sequence positions."""
    return pack_chunks(recipe.pieces(docs), recipe.SEQUENCE_CAPACITY)


def _row_key() -> Column:
    """Build a join key that matches only identical rows and sorts by id, nulls last."""
    null_flags = [F.col(name).isNull() for name in _COLUMNS]
    key = F.struct(
        F.col("doc_id").isNull(), "doc_id", F.xxhash64(*_COLUMNS, *null_flags)
    )
    # Use nullable fields to match materialized keys; a cast inside a join would add a shuffle.
    return key.cast("struct<no_id: boolean, id: bigint, content: bigint>")


def _with_key_as_doc_id(docs: DataFrame) -> DataFrame:
    """Replace `doc_id` with the row key, which the operators pass through unchanged."""
    return docs.select(*_COLUMNS).withColumn("doc_id", _row_key())


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*_COLUMNS, _row_key().alias("key")).dropDuplicates(["key"])


def _drop_rejected(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    rejected_keys = (
        filter_results.filter(~F.col("kept"))
        .select(F.col("doc_id").alias("key"))
        .distinct()
    )
    rejected_keys = materialize(
        rejected_keys.withColumn("rejected", F.lit(True)), "rejected"
    )
    keyed_df = docs.select(*_COLUMNS, _row_key().alias("key"))
    unmatched_df, candidates = (
        (keyed_df.limit(0), keyed_df)
        if fits_broadcast(rejected_keys)
        else _split_by_bloom_filter(keyed_df, rejected_keys)
    )
    accepted_df = skew_join(candidates, rejected_keys, ["key"]).filter(
        F.col("rejected").isNull()
    )
    return unmatched_df.select(*_COLUMNS).union(accepted_df.select(*_COLUMNS))


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those definitely not in `keys_df` (no shuffle needed) and possible matches.

    The keys are hashed into a Bloom filter of bounded size. Its false positive rate rises as it
    fills: from a few hundred million keys, nearly every row is a possible match.
    """
    key_hash = F.xxhash64("key")
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_index = key_hash.bitwiseAND(63)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined_df = df.withColumn("word", word_index).join(
        F.broadcast(bitmap), "word", "left"
    )
    is_absent = or_zero("bits").bitwiseAND(bit_mask) == 0
    return joined_df.filter(is_absent), joined_df.filter(~is_absent)
