"""Tests for quality rules, the quality classifier, and shrinkage of host and path rates."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries, sql
from tallymill.llm.classifier import fit_classifier
from tallymill.llm.corpus import read_corpus
from tallymill.llm.rules import apply_rules, text_metrics
from tallymill.llm.shrinkage import MAX_STRENGTH, fit_prior
from tallymill.llm.site_quality import classify_documents, pool_evidence
from tests.llm.support import (
    make_arrow_table,
    make_corpus_df,
    junk,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, get_physical_plan


def test_rule_metrics_match_reference_sql(corpus, answer):
    columns, expected = run_corpus_sql(corpus[1], sql.RULE_MEASURES)
    rows = answer(queries.rule_verdicts)
    assert all(
        list(row.asDict())[: len(columns) + 1] == [*columns, "kept"] for row in rows
    )
    assert_same_rows([row[: len(columns)] for row in rows], expected)
    assert all(
        row.kept == (not row.base_failed and not row.host_blocked) for row in rows
    )


def test_text_metrics_are_computed_without_python_udfs(spark):
    texts = ["a a a a", "a b c x a b c", "a b a b", "é#\n\né#\n \n \né# "]
    metrics_df = make_corpus_df(spark, "documents", enumerate(texts)).select(
        text_metrics("text")
    )
    assert "Python" not in get_physical_plan(metrics_df)
    assert [tuple(row[0]) for row in metrics_df.collect()] == [
        (4, 4, 0, 1, 0, 4),
        (7, 7, 0, 1, 0, 6),
        (4, 4, 0, 1, 0, 0),
        (3, 6, 3, 3, 1, 0),
    ]


def test_blocks_failing_host_unless_sample_is_small(split_spark):
    def make_words(count):
        return [f"word{i}" for i in range(count)]

    boundary_cases = [
        make_words(49),
        make_words(50),
        make_words(75) + make_words(25),
        make_words(74) + make_words(26),
    ]
    host_counts = {f"fine{i}": (20 - i % 5, i % 5) for i in range(30)}
    host_counts |= {"farm": (5, 45), "unlucky": (1, 2), None: (1, 30)}
    pages = [("fine0", " ".join(words)) for words in boundary_cases]
    for host, (num_good, num_bad) in host_counts.items():
        pages += [(host, generate_text(i, 80)) for i in range(num_good)] + [
            (host, junk(0))
        ] * num_bad
    rows = [(i, text, None, host) for i, (host, text) in enumerate(pages)]
    verdicts = sorted(
        apply_rules(make_corpus_df(split_spark, "documents", rows), "source").collect()
    )
    assert [row.kept for row in verdicts[:4]] == [False, True, True, False]
    assert {row.host for row in verdicts if row.host_blocked} == {"farm"}
    assert {row.host for row in verdicts[4:] if not row.kept} == {"farm"}
    rates = {row.host: row.host_failure_rate for row in verdicts}
    assert rates[None] is None and 0.15 < rates["unlucky"] < 0.5 < rates["farm"] < 0.9


@pytest.mark.parametrize("strength", [8, 60, math.inf])
def test_fit_prior_recovers_true_parameters(spark, strength):
    rng = np.random.default_rng(0)
    n = rng.integers(1, 200, 3_000)
    rates = (
        0.25
        if math.isinf(strength)
        else rng.beta(strength / 4, strength * 3 / 4, len(n))
    )
    failures = rng.binomial(n, rates)
    groups_df = spark.createDataFrame(
        pa.table({"n": n, "total": failures, "squares": failures})
    )
    prior = fit_prior(groups_df)
    assert prior.mean == pytest.approx(0.25, abs=0.01)
    assert prior.strength == pytest.approx(min(strength, MAX_STRENGTH), rel=0.15)


def test_site_quality_decides_only_ambiguous_documents(split_spark):
    site_evidence = {
        ("good", "/"): 6,
        ("bad", "/"): -6,
        ("mixed", "/news"): 6,
        ("mixed", "/ads"): -6,
    }
    rows = [
        (None, *site, evidence)
        for site, evidence in site_evidence.items()
        for _ in range(60)
    ]
    cases = {
        "good host": ("good", "/", 0),
        "bad host": ("bad", "/", None),
        "new path on bad host": ("bad", None, 0),
        "good path": ("mixed", "/news", 0),
        "bad path": ("mixed", "/ads", 0),
        "clear text on bad host": ("bad", "/", 12),
        "new host": ("new", "/", 0.5),
        "no host": (None, None, 0.5),
    }
    rows += [(name, *case) for name, case in cases.items()]
    columns = ["doc_id", "host", "path", "evidence"]
    scored_df = split_spark.createDataFrame(pa.table(list(zip(*rows)), columns))
    verdicts = {
        row.doc_id: row for row in pool_evidence(scored_df, base_rate=0.5).collect()
    }
    rejected = {name for name in cases if not verdicts[name].kept}
    assert rejected == {"bad host", "new path on bad host", "bad path"}
    assert verdicts["new host"].quality == pytest.approx(
        verdicts["no host"].quality, abs=1e-5
    )
    assert verdicts["no host"].path_quality == pytest.approx(0.5, abs=0.01)


def test_classifier_is_accurate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents_df, labels_df = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_classifier(
        documents_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1_500
    )
    held_out_df = labels_df.filter("doc_id % 2 = 1").select(
        "doc_id", F.col("quality").alias("label")
    )
    classified_df = classify_documents(documents_df, classifier, "source", "lang").join(
        held_out_df, "doc_id"
    )
    keep_rates = dict(
        classified_df.groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.03


def test_classifier_returns_one_verdict_per_row(answer, documents):
    verdicts = answer(queries.classified_documents)
    assert_same_rows(
        [row[:1] for row in verdicts], [(row["doc_id"],) for row in documents]
    )
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.quality >= 0.5) for row in verdicts
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]], ids=["none", "only good"])
def test_classifier_keeps_all_documents_without_negative_examples(spark, labels):
    documents_df = make_corpus_df(
        spark,
        "documents",
        [(0, generate_text(0, 60), "en", "a"), (1, None), (2, junk(0))],
    )
    classifier = fit_classifier(
        documents_df, spark.createDataFrame(make_arrow_table("labels", labels))
    )
    verdicts = classify_documents(documents_df, classifier, "source", "lang").collect()
    assert [row.kept for row in verdicts] == [True] * 3
