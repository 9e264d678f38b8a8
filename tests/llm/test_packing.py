"""Tests that packing preserves all tokens, respects capacity limits and matches sequential best-fit."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries, recipe
from tallymill.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_chunks,
)
from tallymill.llm.tokens import Encoding
from tests.llm.support import (
    token_ids_to_bytes,
    checksum,
    make_corpus_df,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows


def pack_sequentially(lengths, capacity):
    scale = np.array(capacity.weights) / capacity.limits()
    residuals, placements = [], []
    for length in lengths:
        demand = capacity.demand(length)
        candidates = [
            (np.square((residual - demand) * scale).sum(), bin_index)
            for bin_index, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        if not candidates:
            residuals.append(capacity.limits())
        bin_index = min(candidates)[1] if candidates else len(residuals) - 1
        placements.append((bin_index, capacity.tokens - residuals[bin_index][0]))
        residuals[bin_index] = residuals[bin_index] - demand
    return placements


def get_contiguous_sequence_lengths(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == sum(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id].append(chunk.length)
    return list(sequences.values())


@given(
    st.lists(st.integers(1, 20), max_size=60),
    st.builds(
        SequenceCapacity,
        tokens=st.just(20),
        documents=st.integers(1, 8),
        attention=st.none() | st.integers(1, 400),
        weights=st.tuples(*[st.sampled_from([0.25, 1.0, 3.0])] * 3),
    ),
)
@settings(max_examples=200, deadline=None, database=None)
def test_batched_best_fit_matches_sequential_packing(lengths, capacity):
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    assert list(zip(*best_fit(lengths, capacity))) == pack_sequentially(
        lengths, capacity
    )


def test_packs_all_tokens_into_near_minimal_sequence_count(answer, documents):
    expected = []
    texts = [row["text"] for row in documents]
    for row, token_ids in zip(
        documents, reference_token_ids(recipe.PACKING_TOKENIZER, texts)
    ):
        boundaries = [
            0,
            *range(len(token_ids) % 1024 or 1024, len(token_ids) + 1, 1024),
        ]
        for chunk_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    stop - start,
                    checksum(token_ids[start:stop]),
                )
            )
    chunks = answer(queries.packed_pieces)
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    sizes = list(map(sum, get_contiguous_sequence_lengths(chunks)))
    assert max(sizes, default=0) <= 1024
    assert len(sizes) <= math.ceil(1.02 * sum(sizes) / 1024) + 1


def test_enforces_capacity_limits_across_groups_with_duplicate_rows(split_spark):
    chunks_df = split_spark.range(900).selectExpr(
        "if(id % 3 = 0, 2, id % 50 + 1) length",
        "7 piece_no",
        "7 given",
        "'x' offset",
        "7 group",
    )
    capacity = SequenceCapacity(tokens=50, documents=5, attention=900)
    packed_rows = pack_chunks(chunks_df, capacity, group_size=100).collect()
    assert sorted(row.length for row in packed_rows) == sorted(
        row.length for row in chunks_df.collect()
    )
    assert {(row.piece_no, row.given, row.group) for row in packed_rows} == {(7, 7, 7)}
    for lengths in get_contiguous_sequence_lengths(packed_rows):
        assert sum(lengths) <= 50 and len(lengths) <= 5
        assert sum(length**2 for length in lengths) <= 900 or len(lengths) == 1


def test_oversized_chunk_raises(spark):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_chunks(spark.range(7, 10).toDF("length"), SequenceCapacity(tokens=8))


def test_assembled_sequences_concatenate_document_token_ids(spark):
    texts = [None, *(generate_text(seed, seed) for seed in range(12))]
    encoding = Encoding.load(recipe.PACKING_TOKENIZER, end_id=2)
    chunks_df = chunk_documents(
        make_corpus_df(spark, "documents", enumerate(texts)), encoding, 64
    )
    sequences = assemble_sequences(
        pack_chunks(chunks_df, SequenceCapacity(tokens=64))
    ).collect()
    token_ids = reference_token_ids(recipe.PACKING_TOKENIZER, texts)
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(len(texts))
    )
    for row in sequences:
        assert row.ids == b"".join(
            token_ids_to_bytes(token_ids[doc_id]) for doc_id in row.doc_ids
        )
        assert row.lengths == [len(token_ids[doc_id]) for doc_id in row.doc_ids]


def test_replaces_invalid_utf8_bytes(spark):
    # The text is deliberately truncated in the middle of a multibyte character.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'636166C3') AS text"
    )
    (expected,) = reference_token_ids(
        recipe.PACKING_TOKENIZER, ["caf\N{REPLACEMENT CHARACTER}"]
    )
    assert recipe.pieces(malformed_df).first().ids == token_ids_to_bytes(expected)
