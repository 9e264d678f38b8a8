"""Tests that sharded block-max WAND search matches brute-force BM25 scoring."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
import regex

from tallymill.llm import queries, wand
from tallymill.llm.search import TERM, _plan_search_waves, build_index, search
from tallymill.llm.wand import Bm25, Shard, build_inverted_index
from tests.llm.support import make_corpus_df, generate_text
from tests.support import assert_same_rows


def extract_terms(text):
    return regex.findall(TERM, (text or "").lower())


def brute_force_search(doc_rows, query_rows, k, bm25=Bm25()):
    term_counts = [(doc_id, Counter(extract_terms(text))) for doc_id, text in doc_rows]
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    mean_length = sum(counts.total() for _, counts in term_counts) / max(
        1, len(term_counts)
    )
    doc_term_scores = []
    for doc_id, counts in term_counts:
        length_norm = bm25.k1 * (1 - bm25.b + bm25.b * counts.total() / mean_length)
        idf = {
            t: math.log((len(term_counts) + 1) / (doc_freqs[t] + 0.5)) for t in counts
        }
        term_scores = {
            t: idf[t] * tf * (bm25.k1 + 1) / (tf + length_norm)
            for t, tf in counts.items()
        }
        doc_term_scores.append((doc_id, term_scores))
    query_terms = defaultdict(set)
    for query_id, text in query_rows:
        query_terms[query_id].update(extract_terms(text))
    for query_id, terms in query_terms.items():
        scores = [
            (doc_id, sum(term_scores[t] for t in terms & term_scores.keys()))
            for doc_id, term_scores in doc_term_scores
        ]
        hits = [(doc_id, round(score, 6)) for doc_id, score in scores if score]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def generate_multilingual_corpus(num_documents, languages, words):
    """Generate term lists of widely varying length, with a Zipfian vocabulary per language."""
    rng = random.Random(1)
    cum_weights = list(accumulate(1 / rank for rank in range(1, words + 1)))
    lengths = [int(rng.lognormvariate(4, 1)) for _ in range(num_documents)]
    samples = [
        rng.choices(range(words), cum_weights=cum_weights, k=length)
        for length in lengths
    ]
    return [
        [f"l{i % languages}w{word}" for word in sample]
        for i, sample in enumerate(samples)
    ]


def make_query_arrays(doc_terms, query_terms):
    doc_freqs = Counter(term for terms in doc_terms for term in set(terms))
    distinct_terms = [sorted(set(terms)) for terms in query_terms]
    idf = {
        term: math.log((len(doc_terms) + 1) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    return pa.array(distinct_terms), pa.array(
        [[idf[term] for term in terms] for terms in distinct_terms]
    )


def build_single_shard(doc_terms):
    mean_length = sum(map(len, doc_terms)) / len(doc_terms)
    return Shard(
        *build_inverted_index(pa.array(range(len(doc_terms))), pa.array(doc_terms)),
        mean_length,
        Bm25(),
    )


def test_similar_documents_match_brute_force(answer, documents):
    doc_rows = [(row["doc_id"], row["text"]) for row in documents]
    query_rows = [row for row in doc_rows if row[0] is not None and row[0] % 20 == 0]
    actual = answer(queries.similar_documents)
    assert_same_rows(actual, brute_force_search(doc_rows, query_rows, k=10))


@pytest.mark.parametrize(("k", "bm25"), [(3, Bm25()), (200, Bm25(k1=2.0, b=0.0))])
def test_sharded_search_matches_brute_force_with_ties(split_spark, tmp_path, k, bm25):
    doc_rows = [
        (i, generate_text(0 if i % 3 == 0 else i, 30)) for i in range(300, 0, -1)
    ]
    doc_rows += [(None, generate_text(0, 30)), (7, None), *[(900, "")] * 700]
    query_rows = [
        (1, generate_text(0, 30)),
        (2, "an"),
        (3, "absent"),
        (4, None),
        (5, "be"),
        (5, "BE ca"),
    ]
    query_rows.append((None, "do"))
    index_dir = str(tmp_path / "the index")
    build_index(
        make_corpus_df(split_spark, "documents", doc_rows), index_dir, shard_terms=600
    )
    assert split_spark.read.parquet(f"{index_dir}/shards").count() > 10
    queries_df = make_corpus_df(split_spark, "documents", query_rows).withColumnRenamed(
        "doc_id", "query_id"
    )
    actual = search(queries_df, index_dir, k, bm25).collect()
    assert_same_rows(actual, brute_force_search(doc_rows, query_rows, k, bm25))


def test_score_bounds_prune_most_matching_documents():
    doc_terms = [
        extract_terms(generate_text(seed, 30 + seed % 50)) for seed in range(2_000)
    ]
    documents, postings = build_inverted_index(
        pa.array(range(len(doc_terms))), pa.array(doc_terms)
    )
    doc_freqs = dict(zip(*postings.select(["term", "frequency"]).to_pydict().values()))
    query_terms = [sorted(set(terms)) for terms in doc_terms[:20]]
    weights = [
        [math.log(2_001 / (doc_freqs[term] + 0.5)) for term in terms]
        for terms in query_terms
    ]
    shard = Shard(documents, postings, mean_length=55, bm25=Bm25())
    results = list(
        shard.search(
            pa.array(query_terms), pa.array(weights), [0] * len(query_terms), k=5
        )
    )
    assert [shard.doc_ids[top_docs[0]].as_py() for top_docs, _ in results] == list(
        range(20)
    )
    assert shard.evaluated < 0.1 * len(query_terms) * len(doc_terms)


def test_posting_lists_beyond_long_list_capacity_are_fully_scored():
    doc_terms = [[f"t{i}" for i in range(0, 6_000, step)] for step in (1, 2, 3, 5, 7)]
    documents, postings = build_inverted_index(
        pa.array(range(len(doc_terms))), pa.array(doc_terms)
    )
    doc_freqs = Counter(term for terms in doc_terms for term in terms)
    weights = [
        [math.log(6 / (doc_freqs[term] + 0.5)) for term in terms] for terms in doc_terms
    ]
    shard = Shard(documents, postings, mean_length=doc_freqs.total() / 5, bm25=Bm25())
    results = shard.search(
        pa.array(doc_terms), pa.array(weights), [0] * len(doc_terms), k=3
    )
    actual = [
        (query_id, rank, shard.doc_ids[doc_index].as_py(), float(score))
        for query_id, hits in enumerate(results)
        for rank, (doc_index, score) in enumerate(zip(*hits), 1)
    ]
    doc_rows = list(enumerate(map(" ".join, doc_terms)))
    assert_same_rows(actual, brute_force_search(doc_rows, doc_rows, k=3))


def test_full_document_queries_score_few_candidates_beyond_top_k():
    doc_terms = generate_multilingual_corpus(3_000, languages=1, words=2_000)
    shard = build_single_shard(doc_terms)
    query_arrays = make_query_arrays(
        doc_terms, [t for t in doc_terms if len(t) > 100][:40]
    )
    thresholds = [
        scores[-1] for _, scores in shard.search(*query_arrays, [0] * 40, k=10)
    ]
    shard.evaluated = 0
    assert [
        scores[9] for _, scores in shard.search(*query_arrays, thresholds, k=10)
    ] == thresholds
    assert shard.evaluated < 2 * 10 * 40


def test_frequent_terms_in_minority_languages_are_bounded_not_accumulated():
    doc_terms = generate_multilingual_corpus(3_000, languages=6, words=500)
    doc_freqs = Counter(term for terms in doc_terms for term in set(terms))
    shard = build_single_shard(doc_terms)
    assert (
        len(
            list(
                shard.search(
                    *make_query_arrays(doc_terms, doc_terms[:40]), [0] * 40, k=10
                )
            )
        )
        == 40
    )
    assert shard.added < 0.1 * sum(
        doc_freqs[term] for terms in doc_terms[:40] for term in set(terms)
    )


@pytest.mark.parametrize("bm25", [Bm25(), Bm25(k1=0.0), Bm25(k1=2.0, b=1.0)])
def test_merged_multilingual_shards_match_brute_force(bm25):
    doc_terms = generate_multilingual_corpus(900, languages=3, words=400)
    doc_terms += [
        *[doc_terms[1]] * 400,
        doc_terms[2] + doc_terms[3],
        ["l0w0"] * 70_000,
        [],
        [],
    ]
    ids = pa.array(range(len(doc_terms), 0, -1))
    term_lists = pa.array(doc_terms)
    segments = [
        build_inverted_index(ids[i : i + 434], term_lists[i : i + 434])
        for i in range(0, len(ids), 434)
    ]
    merged = wand.merge(
        (documents, postings.to_batches(100)) for documents, postings in segments
    )
    shard = Shard(*merged, sum(map(len, doc_terms)) / len(doc_terms), bm25)
    query_terms = [*doc_terms[:30], *doc_terms[-4:]]
    doc_rows = list(zip(ids.to_pylist(), map(" ".join, doc_terms)))
    expected = list(
        brute_force_search(doc_rows, enumerate(map(" ".join, query_terms)), 5, bm25)
    )
    kth_scores = {query_id: score for query_id, rank, _, score in expected if rank == 5}
    for thresholds in (
        [0] * len(query_terms),
        [kth_scores.get(i, 0) for i in range(len(query_terms))],
    ):
        actual = [
            (query_id, rank, shard.doc_ids[doc_index].as_py(), float(score))
            for query_id, hits in enumerate(
                shard.search(
                    *make_query_arrays(doc_terms, query_terms), thresholds, k=5
                )
            )
            for rank, (doc_index, score) in enumerate(zip(*hits), 1)
        ]
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("length", "visits"), [(1_000, 6), (6_000_000, 11), (50_000_000, 22)]
)
def test_search_plan_covers_each_shard_once_and_groups_small_shards(
    spark, length, visits
):
    shard_names = [f"shard-{i:02d}" for i in range(22)]
    shards = pa.table(
        {"name": shard_names, "documents": [10] * 22, "length": [length] * 22}
    )
    tasks = [
        task
        for wave in _plan_search_waves(spark.createDataFrame(shards))
        for task in wave.collect()
    ]
    groups = [task["names"] for task in tasks if task["share"] == 0]
    assert sorted(name for group in groups for name in group) == shard_names
    assert len(groups) == visits


def test_score_thresholds_propagate_to_every_query_block(
    split_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallymill.llm.search._TERMS_PER_BLOCK", 300)
    doc_rows = list(
        enumerate(
            map(" ".join, generate_multilingual_corpus(200, languages=2, words=300))
        )
    )
    query_rows = [*doc_rows[:40], (None, doc_rows[50][1])]
    index_dir = str(tmp_path / "index")
    build_index(
        make_corpus_df(split_spark, "documents", doc_rows), index_dir, shard_terms=1_000
    )
    assert split_spark.read.parquet(f"{index_dir}/shards").count() > 12
    queries_df = make_corpus_df(split_spark, "documents", query_rows).withColumnRenamed(
        "doc_id", "query_id"
    )
    assert_same_rows(
        search(queries_df, index_dir, k=3).collect(),
        brute_force_search(doc_rows, query_rows, k=3),
    )
