"""Tests for source mixing: target sizes, van der Corput ordering and independence from partitioning."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallymill.llm import mixing, queries
from tallymill.llm.mixing import mix_sources
from tallymill.sources.tables import create_literal_df
from tests.llm.support import make_corpus_df, split_on_whitespace
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples


def reference_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sorted_sources, cycle((3, 1, 2))))
    targets = {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]
    return targets


def make_weights_df(spark, **weights):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return create_literal_df(spark, rows, "source string, weight double")


def test_each_source_meets_its_redistributed_target(answer, documents):
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
    targets = reference_redistributed_targets(sizes)
    usage = answer(queries.source_mix)
    expected = [
        (
            row["doc_id"],
            len(split_on_whitespace(row["text"])),
            sizes[source],
            float(targets[source]),
        )
        for row in documents
        for source in [row["source"]]
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for source, target in targets.items():
        rows = [row for row in usage if row.source == source]
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        min_epochs = 1 if target >= sizes[source] else 0
        assert all(
            min_epochs * row.size <= row.taken <= (min_epochs + 1) * row.size
            for row in rows
        )
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1


def test_slots_follow_van_der_corput_order_with_fixed_size_blocks(
    split_spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_POINTS_PER_ROW", 7)
    rows = [(i, None, None, "abc"[i % 3], 5 + i % 37) for i in range(150)]
    documents_df = make_corpus_df(split_spark, "documents", rows + rows[:5])
    weights_df = make_weights_df(split_spark, a=5, b=2, c=3)
    options = {"volume": 1.2, "max_epochs": 3, "block_size": 16}
    mix = mix_sources(documents_df, F.col("n_chars"), weights_df, **options)
    blocks = defaultdict(list)
    for span in sorted(mix.spans.collect()):
        assert span.offset == sum(previous.length for previous in blocks[span.slot])
        assert 0 <= span.start < span.start + span.length <= rows[span.doc_id][4]
        blocks[span.slot].append(span)
    assert list(blocks) == list(range(len(blocks)))
    assert (
        sum(sum(span.length for span in spans) != 16 for spans in blocks.values()) <= 3
    )

    source_order = [spans[0].source for spans in blocks.values()]
    n_bits = len(source_order).bit_length()
    sorted_sources = sorted(source_order)
    points = [int(f"{step:0{n_bits}b}"[::-1], 2) for step in range(2**n_bits)]
    assert source_order == [
        sorted_sources[point] for point in points if point < len(sorted_sources)
    ]
    assert all(
        abs(source_order[:end].count("a") - end / 2) < 3
        for end in range(len(source_order))
    )
    epochs = [
        span.epoch for spans in blocks.values() for span in spans if span.source == "a"
    ]
    assert epochs == sorted(epochs)

    repartitioned_mix = mix_sources(
        documents_df.repartition(5), F.col("n_chars"), weights_df, **options
    )
    assert collect_sorted_tuples(
        repartitioned_mix.spans.drop("row_no")
    ) == collect_sorted_tuples(mix.spans.drop("row_no"))


def test_excludes_unweighted_sources_and_enforces_max_epochs(spark):
    sizes = [("a", 10), ("a", None), ("a", -4), ("b", 10), (None, 10)]
    documents_df = make_corpus_df(
        spark, "documents", [(i, None, None, *row) for i, row in enumerate(sizes)]
    )
    weights_df = make_weights_df(spark, a=0.1, b=0, absent=9)
    usage_df = mix_sources(
        documents_df, F.col("n_chars"), weights_df, volume=5, max_epochs=2
    ).usage()
    assert collect_sorted_tuples(usage_df, "doc_id", "taken") == [
        (0, 20),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    with pytest.raises(ValueError):
        mix_sources(documents_df, F.col("n_chars"), weights_df, block_size=0)


def test_schedule_is_not_broadcast(spark):
    documents_df = make_corpus_df(spark, "documents", [(1, None, None, "a", 10)])
    spans_df = mix_sources(
        documents_df, F.col("n_chars"), make_weights_df(spark, a=1)
    ).spans
    assert re.search(r"SortMergeJoin\nLeft keys .*block", get_physical_plan(spans_df))
