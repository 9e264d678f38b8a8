"""Tests for SimHash fingerprints, Golay keys, links and components against brute force."""

import random
import string
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.llm import components, queries
from tallymill.llm.components import connected_components
from tallymill.llm.golay import with_nearby_codewords
from tallymill.llm.simhash import group_near_duplicates, find_near_duplicate_links
from tallymill.plans.scratch import materialize
from tests.llm.support import (
    make_corpus_df,
    reference_connected_components,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_sorted_tuples

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = split_on_whitespace((text or "").translate(LOWER_ASCII))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(1, len(words))))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_duplicate_groups(fingerprints, max_distance):
    fingerprints = set(fingerprints)
    pairs = combinations(fingerprints, 2)
    links = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return reference_connected_components(fingerprints, links)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_near_duplicate_groups_match_brute_force(answer, documents):
    fingerprints = [reference_simhash(row["text"]) for row in documents]
    roots = reference_duplicate_groups(fingerprints, 2)
    ids_by_root = defaultdict(set)
    for row, fingerprint in zip(documents, fingerprints):
        ids_by_root[roots[fingerprint]] |= {row["doc_id"]} - {None}
    expected = [
        (
            row["doc_id"],
            f"{fingerprint:016x}",
            min(ids_by_root[roots[fingerprint]], default=None),
        )
        for row, fingerprint in zip(documents, fingerprints)
    ]
    assert_same_rows(answer(queries.near_duplicate_groups), expected)


def test_grouping_handles_short_texts_null_ids_and_extra_columns(spark):
    rows = [
        (4, "Two words"),
        (2, "two\nWORDS"),
        (None, "É"),
        (7, "é"),
        (9, None),
        (8, " "),
    ]
    groups_df = group_near_duplicates(make_corpus_df(spark, "documents", rows))
    expected = [(None, None), (2, 2), (4, 2), (7, 7), (8, 8), (9, 8)]
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == expected


def test_every_syndrome_yields_one_or_six_codewords(spark):
    words_df = spark.range(0x5A5 << 11, 0x5A6 << 11)
    key_counts_df = (
        with_nearby_codewords(words_df, F.col("id"), "index")
        .distinct()
        .groupBy("id")
        .count()
    )
    assert collect_sorted_tuples(
        key_counts_df.toDF("id", "keys").groupBy("keys").count()
    ) == [(1, 277), (6, 1771)]


@pytest.mark.parametrize("wide_keys", [False, True])
def test_links_all_pairs_within_hamming_distance_two(spark, wide_keys):
    rng, expected = random.Random(0), []
    for bits in [*combinations(range(64), 2), *combinations(range(64), 1)]:
        value = rng.getrandbits(64)
        pair = to_signed_int64(value), to_signed_int64(
            value ^ sum(1 << bit for bit in bits)
        )
        expected.append((max(pair), min(pair)))
    fingerprints = pa.table(
        {"fingerprint": [value for pair in expected for value in pair]}
    )
    links_df = find_near_duplicate_links(
        spark.createDataFrame(fingerprints), wide_keys=wide_keys
    )
    assert collect_sorted_tuples(links_df) == sorted(expected)


@pytest.mark.parametrize("max_distance", [1, 2])
def test_oversized_buckets_preserve_connected_components(split_spark, max_distance):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(30, 64), rng.randint(1, 5)) for _ in range(700))
    fingerprints = list(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    )
    fingerprints_df = split_spark.createDataFrame(
        pa.table({"fingerprint": fingerprints})
    )
    links = collect_sorted_tuples(
        find_near_duplicate_links(fingerprints_df, max_distance, max_bucket=6)
    )
    assert reference_connected_components(
        fingerprints, links
    ) == reference_duplicate_groups(fingerprints, max_distance)


def test_star_passes_alone_resolve_chains_and_hubs(spark, monkeypatch):
    def normalise_without_merging(links_df):
        ordered_df = links_df.select(F.greatest("high", "low"), F.least("high", "low"))
        return materialize(
            ordered_df.toDF("high", "low").filter("high != low"), "links"
        )

    monkeypatch.setattr(components, "_merged", normalise_without_merging)
    chain = random.Random(2).sample(range(-20, 20), 40)
    links = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 300)],
        (100, 500),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*links)), ["a", "b"]))
    )
    assert dict(components_df.collect()) == reference_connected_components(
        {n for link in links for n in link}, links
    )
