"""Helpers for small test corpora. All texts, hosts and chat turns are synthetic."""

import os
import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm.corpus import CORPUS_TABLES

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}
_SYLLABLES = "an be ca do en fi go hu in jo ka lu mé no or pü".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_no size position count key host path rule verdict kept quality fingerprint component_id "
    "piece start length ids offset payload order part terms content weight target n_words"
).split()


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build a corpus table in Arrow, filling omitted trailing columns with nulls."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in CORPUS_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a corpus DataFrame in up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, in which short words recur frequently."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text with excessive symbols, uppercase or repetition."""
    words = generate_text(seed, 120).split()
    variants = [
        [word + "$$$" for word in words],
        [word.upper() + "!!" for word in words],
        [word for word in words[:6] for _ in range(20)],
    ]
    return " ".join(variants[seed % 3])


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in every column, duplicates, ties, unusual whitespace and a very long text."""
    regular_docs = [
        (i, generate_text(i, 40 + 7 * i), "en", f"src{i % 4}") for i in range(40)
    ]
    return [
        *regular_docs,
        *[(40 + i, junk(i), "en", "src1") for i in range(12)],
        regular_docs[20],
        regular_docs[20],
        (21, generate_text(900, 90), "de", "src0"),
        (60, regular_docs[30][1], "fr", "Src9"),
        (61, regular_docs[30][1].replace(" ", " \t"), "fr", "é"),
        (62, None, "en", "src0"),
        (63, "", None, "hollow"),
        (64, " \n\t\x0b\x0c\r", "en", None),
        (65, "one", None, None),
        (
            66,
            "a\u00a0b \u2003c 😀 <|endoftext|> İ ẞ e\u0301 \x00\x1c x\u0085 y  ",
            "en",
            "src2",
        ),
        (67, "a b c\na b c\n \n \na b c d #*|", "en", "src2"),
        (68, generate_text(901, 30_000), "en", "src3"),
        (None, generate_text(902, 80), "en", "src3"),
        (None, generate_text(903, 80), None, None),
        (None, None, None, None),
        (-(2**63), generate_text(904, 70), "en", "src0"),
        (2**63 - 1, generate_text(905, 70), "en", "src0"),
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(token_ids_to_bytes(token_ids))


def run_corpus_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the corpus tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_name in CORPUS_TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
