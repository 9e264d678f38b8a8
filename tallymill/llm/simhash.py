"""Cluster near-duplicate documents by 64-bit SimHash, with no missed fingerprint matches.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance 2 match on
at least one of three disjoint blocks, and the segment after that block differs in at most two bits.
They therefore share a bucket keyed by that block and a Golay codeword near that segment.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.functions.columns import ColumnOrName, record
from tallymill.llm import golay
from tallymill.llm.components import connected_components
from tallymill.llm.corpus import null_to_empty
from tallymill.llm.workers import ship_library
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize

HASH_SEED = 42

_BITS = 64
_BLOCKS = golay.TOLERATED_ERRORS + 1
_BLOCK_BITS = _BITS // _BLOCKS
_TAIL_BITS = _BITS - _BLOCK_BITS - golay.WORD_BITS
# Above this many fingerprints, most narrow-key buckets would contain random collisions.
_WIDE_KEY_THRESHOLD = 2**32


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for each (`doc_id`, `text`) row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Null text and text without words have fingerprint 0 and
    are linked as usual. Rows with duplicate ids are each grouped by their own text. Null ids are
    skipped when labeling a component, so `component_id` is null only if all its ids are null.
    Empty input gives empty output; other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_library(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = simhash_udf(null_to_empty("text").cast("binary")).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", fingerprint), "fingerprints")
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct")
    wide_keys = distinct_df.count() > _WIDE_KEY_THRESHOLD
    roots = connected_components(
        find_near_duplicate_links(distinct_df, max_distance, wide_keys)
    )
    component_id = F.coalesce("component_id", "doc_id")
    labeled_df = skew_join(
        fingerprints, _assign_component_ids(distinct_df, roots), ["fingerprint"]
    )
    return labeled_df.withColumn("component_id", component_id)


def _assign_component_ids(distinct_df: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `component_id` of each fingerprint that is duplicated or linked to another."""
    members = (
        distinct_df.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    members = materialize(members, "grouped")
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("component_id")), "ids"
    )
    return skew_join(members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and a shingle's words are joined by spaces. Every occurrence of a shingle counts.
    Text with fewer than `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int = 2,
    wide_keys: bool = False,
    max_bucket: int = 32,
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) connecting distinct fingerprints within `max_distance`.

    Buckets with up to `max_bucket` members are self-joined and the candidate pairs verified. Larger
    buckets, which form around heavily duplicated texts, are also linked exactly, but at a constant
    cost per member. `wide_keys` decodes a second segment, producing five times as many keys but
    far fewer random collisions, which pays off from a few billion fingerprints. Neither option
    changes the resulting components.
    """
    if not 0 <= max_distance <= golay.TOLERATED_ERRORS:
        raise ValueError(f"max_distance must be from 0 to {golay.TOLERATED_ERRORS}")
    keyed_df = _bucket_keys(fingerprints, wide_keys)
    bucket_sizes = materialize(
        keyed_df.groupBy("key").count().filter(F.col("count") > 1), "buckets"
    )
    members = materialize(
        skew_join(keyed_df, bucket_sizes, ["key"], "inner"), "members"
    )
    small_bucket_df = members.filter(F.col("count") <= max_bucket).select(
        "key", "fingerprint"
    )
    pairs = small_bucket_df.join(small_bucket_df.toDF("key", "other"), "key").drop(
        "key"
    )
    large_bucket_df = (
        members.filter(F.col("count") > max_bucket).select("fingerprint").distinct()
    )
    candidates = pairs.filter(F.col("fingerprint") > F.col("other")).union(
        _find_midpoint_candidates(large_bucket_df)
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return candidates.filter(distance.between(1, max_distance)).distinct()


def _bucket_keys(fingerprints: DataFrame, wide_keys: bool) -> DataFrame:
    """Return a row per fingerprint and bucket `key` (block index, block bits, nearby codewords)."""
    fingerprint = F.col("fingerprint")
    rotations = [
        F.shiftleft(fingerprint, shift).bitwiseOR(
            F.shiftrightunsigned(fingerprint, -shift % _BITS)
        )
        for shift in range(0, _BLOCKS * _BLOCK_BITS, _BLOCK_BITS)
    ]
    rotated_df = fingerprints.select(
        fingerprint, F.posexplode(F.array(*rotations)).alias("block", "bits")
    )
    block_bits = F.shiftrightunsigned("bits", _BITS - _BLOCK_BITS)
    keyed_df = rotated_df.withColumn("key", block_bits * _BLOCKS + F.col("block"))
    segments = [F.shiftright("bits", _TAIL_BITS).bitwiseAND(2**golay.WORD_BITS - 1)]
    if wide_keys:
        segments.append(F.col("bits").bitwiseAND(2**_TAIL_BITS - 1))
    for segment in segments:
        keyed_df = golay.with_nearby_codewords(keyed_df, segment, "codeword")
        keyed_df = keyed_df.withColumn(
            "key", F.shiftleft("key", golay.INDEX_BITS) + F.col("codeword")
        )
    return keyed_df.select("key", "fingerprint")


def _find_midpoint_candidates(fingerprints: DataFrame) -> DataFrame:
    """Generate candidate pairs for dense clusters by grouping on single-bit flips.

    Fingerprints two bits apart are each one bit from a common midpoint. At most 65 fingerprints
    lie within one bit of a midpoint, all within two bits of each other, so it is enough to link
    them to one representative: the midpoint itself, if present.
    """
    flip_masks = F.lit(
        [0, *(1 << bit for bit in range(_BITS - 1)), -(2 ** (_BITS - 1))]
    )
    representative = F.min(
        record(is_off=F.col("flip") != 0, fingerprint="fingerprint")
    )["fingerprint"]
    return (
        fingerprints.withColumn("flip", F.explode(flip_masks))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
        .agg(
            F.collect_list("fingerprint").alias("around"), representative.alias("other")
        )
        .filter(F.size("around") > 1)
        .select(F.explode("around").alias("fingerprint"), "other")
    )
