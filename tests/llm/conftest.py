"""Fixtures for the sample, edge-case and empty corpora."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row, SparkSession

from tallymill.llm.__main__ import find_queries
from tallymill.llm.corpus import CORPUS_TABLES
from tests.llm.support import make_arrow_table, make_edge_case_documents, generate_text

# Synthetic pages: duplicate payloads around the 100-byte threshold, and URL rule edge cases.
EDGE_CASE_PAGES = [
    (5, "https://example.org/es/1", "x" * 100),
    (3, "HTTP://WWW.Example.ORG/en/19?x=/es/#top", "x" * 100),
    (3, "HTTP://WWW.Example.ORG/en/19?x=/es/#top", "x" * 100),
    (3, "https://notexample.org/es/", "x" * 100),
    (None, "https://example.org", "x" * 100),
    (6, "https://example.org?/es/", "y" * 99),
    (7, "https://example.org:443/es/", "y" * 99),
    (8, "https://a.b.c.d.e.f.example.org/EN/1", "é" * 50),
    (9, "x://org/://a.com/de/", "é" * 50),
    (10, "example.org/es/", None),
    (11, None, None),
    (12, "://com/de", ""),
    (13, "https://É.com/de/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n" * 9),
    (14, "https://example.org.evil.net/es/", generate_text(1, 300_000)),
    (None, None, "z" * 200),
    (None, None, "z" * 200),
    *[(100 + i, f"https://shop.com/fr/{i}", "hot " * 30) for i in range(60)],
]


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name in CORPUS_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [(i, int(i < 40)) for i in range(52)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    tables = {
        "documents": make_edge_case_documents(),
        "labels": labels,
        "pages": EDGE_CASE_PAGES,
    }
    return _write(tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """Return each corpus's session and directory; edge-case data uses the large-scale code paths."""
    session = request.getfixturevalue(
        "split_spark" if request.param == "odd_corpus" else "spark"
    )
    return session, request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def documents(corpus: tuple[SparkSession, str]) -> list[dict]:
    """Return the rows of the current corpus's documents table."""
    return pq.read_table(f"{corpus[1]}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def answer(corpus: tuple[SparkSession, str]) -> Callable[[Callable], list[Row]]:
    """Return a result lookup by query. All queries run concurrently because their jobs are small."""

    def run_query(query: Callable) -> list[Row]:
        return query(*corpus).collect()

    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(run_query, query) for query in find_queries().values()
        }
    return lambda query: futures[query].result()
