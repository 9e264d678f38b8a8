"""Tests for each pipeline stage in isolation and for end-to-end document cleaning and packing."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tallymill.llm import recipe, stages
from tallymill.llm.corpus import CORPUS_TABLES
from tests.llm.support import (
    token_ids_to_bytes,
    make_corpus_df,
    junk,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples


def get_retained_documents(stage, spark, rows, data_dir=None):
    retained_df = stage(spark, make_corpus_df(spark, "documents", rows), data_dir)
    assert dict(retained_df.dtypes) == CORPUS_TABLES["documents"]
    return collect_sorted_tuples(retained_df, "doc_id", "text")


@pytest.mark.parametrize(
    "stage", [stages.keep_classified_good, stages.keep_within_rules]
)
def test_filters_evaluate_rows_with_duplicate_ids_independently(
    split_spark, odd_corpus, stage
):
    good_rows = [
        (1, generate_text(1, 200)),
        (1, generate_text(1, 200)),
        (2, generate_text(2, 200)),
        (None, generate_text(3, 200)),
    ]
    bad_rows = [(2, junk(2)), (None, junk(5)), *[(3, junk(8))] * 40]
    assert_same_rows(
        get_retained_documents(stage, split_spark, good_rows + bad_rows, odd_corpus),
        good_rows,
    )


def test_deduplication_keeps_one_row_per_group(split_spark):
    text_a, text_b, text_c = (generate_text(seed, 2_000) for seed in range(3))
    rows = [
        *[(5, text_a)] * 40,
        (None, text_a),
        (7, text_a + " more"),
        (5, text_b),
        (8, None),
        (9, ""),
    ]
    rows += [(None, text_c)] * 2
    expected = [(5, text_a), (5, text_b), (8, None), (None, text_c)]
    assert_same_rows(
        get_retained_documents(stages.keep_one_per_group, split_spark, rows), expected
    )


def test_mixing_resamples_whole_documents_by_source_weight(split_spark):
    sources = ["a"] * 20 + ["b"] * 20 + [None] * 20
    rows = [
        (min(i, 50), generate_text(min(i, 50), 10), None, source)
        for i, source in enumerate(sources)
    ]
    mixed_rows = get_retained_documents(
        stages.repeat_as_mixed, split_spark, [*rows, (99, None, None, "a")]
    )
    assert Counter(sources[doc_id] for doc_id, _ in mixed_rows) == {
        "a": 40,
        "b": 17,
        None: 33,
    }
    assert set(mixed_rows) <= {row[:2] for row in rows}


@pytest.mark.parametrize("stage", [stages.keep_one_per_group, stages.repeat_as_mixed])
def test_stage_shuffles_text_column_once(split_spark, stage):
    documents_df = make_corpus_df(
        split_spark, "documents", [(i, generate_text(i, 9)) for i in range(4)]
    )
    plan = get_physical_plan(stage(split_spark, documents_df, None))
    assert len(re.findall(r"\) Exchange\nInput .*(?:text|first)#", plan)) == 1


def test_pipeline_packs_complete_clean_documents(spark, odd_corpus):
    chunks = corpus_pipeline.run(spark, odd_corpus).collect()
    copy_counts = Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0)
    assert not copy_counts.keys() & {0, 1, *range(40, 68)}
    assert {copy_counts[doc_id] for doc_id in range(4, 40, 4)} == {2}
    texts = {
        row[0]: row[1]
        for row in make_edge_case_documents()
        if row[0] in copy_counts.keys() - {None, 21}
    }
    for doc_id, token_ids in zip(
        texts, reference_token_ids(recipe.PACKING_TOKENIZER, texts.values())
    ):
        doc_chunks = sorted(
            {(row.piece, bytes(row.ids)) for row in chunks if row.doc_id == doc_id}
        )
        assert b"".join(content for _, content in doc_chunks) == token_ids_to_bytes(
            token_ids
        )
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
