"""Tests that fragment tokenization matches full-text tokenization and token files round-trip."""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import queries, tokens
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokens import Encoding
from tests.llm.support import (
    checksum,
    make_corpus_df,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'ab1é—à\u00a0\u0085\u2028\u3000\u0301Σ😀",
    "  ",
    "\n\n",
    "'s",
    "<|endoftext|>",
]


def encoded(encoding, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids[start:stop].tolist()
        for _, ids, offsets in encoding.encode([batch])
        for start, stop in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_tokenization_matches_full_text_tokenization(name):
    encoding = Encoding.load(name, end_id=2)
    reference_tokenizer = Tokenizer.from_str(encoding.definition)
    reference_tokenizer.encode_special_tokens = True
    text_strategy = (
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    )

    @given(st.lists(text_strategy, min_size=1, max_size=8))
    @settings(max_examples=300, deadline=None, database=None)
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            for text in texts
        ]
        assert encoded(encoding, texts) == expected

    assert_matches_reference()


def test_cache_eviction_and_small_batches_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    monkeypatch.setattr(tokens, "_TEXT_BYTES_PER_STEP", 3_000)
    texts = [generate_text(seed, 100 * seed) for seed in range(12)]
    name = "byte_bpe_50k.json"
    assert encoded(Encoding.load(name, end_id=2), texts) == reference_token_ids(
        name, texts
    )


def test_boundary_sensitive_tokenizer_falls_back_to_full_text():
    definition = json.loads(Encoding.load("byte_bpe_50k.json", end_id=2).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoding = Encoding(json.dumps(definition), end_id=2)
    text = generate_text(1, 50)
    expected = Tokenizer.from_str(encoding.definition).encode(text).ids + [2]
    assert encoded(encoding, [text]) == [expected]


def test_stored_tokens_are_complete_and_sorted_by_doc_id(answer, documents):
    stored_rows = sorted(answer(queries.stored_tokens), key=lambda row: row.start)
    expected_ids = reference_token_ids(
        queries.FILE_TOKENIZER, [row["text"] for row in documents]
    )
    expected = [
        (row["doc_id"], len(ids), checksum(ids))
        for row, ids in zip(documents, expected_ids)
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows], expected
    )
    end_offsets = accumulate(row.n_tokens for row in stored_rows)
    assert [row.start + row.n_tokens for row in stored_rows] == list(end_offsets)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_support_memmap_and_corruption_is_detected(
    split_spark, tmp_path, end_id, id_type
):
    rows = [(i, generate_text(i, 30)) for i in range(40)]
    output_dir = tmp_path / "the tokens"
    name = "byte_bpe_50k.json"
    documents_df = make_corpus_df(split_spark, "documents", rows[::-1])
    encoding = Encoding.load(name, end_id)
    shards = sorted(
        write_token_files(documents_df, str(output_dir), encoding).collect()
    )
    assert len(shards) > 1
    actual = []
    for shard in shards:
        assert (shard.document_base, shard.token_base) == (
            len(actual),
            sum(map(len, actual)),
        )
        ids = np.memmap(output_dir / f"shards/{shard.name}.bin", id_type, mode="r")
        offsets = np.memmap(output_dir / f"shards/{shard.name}.idx", "<u8", mode="r")
        actual += [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
    assert actual == [
        ids[:-1] + [end_id]
        for ids in reference_token_ids(name, [text for _, text in rows])
    ]

    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(output_dir), encoding)
    (output_dir / "shards/part-000000-failed-attempt.bin").write_bytes(b"left over")
    assert collect_sorted_tuples(
        read_token_files(split_spark, str(output_dir)), "doc_id"
    ) == [r[:1] for r in rows]
    (output_dir / f"shards/{shards[0].name}.bin").write_bytes(b"\0\0\0\0")
    with pytest.raises(Exception, match="do not match the manifest"):
        read_token_files(split_spark, str(output_dir)).collect()
