"""Tests for WARC archives and URL filters. All pages and rules are synthetic."""

import gzip
import random
from datetime import datetime

import pyarrow as pa
import pytest

from tallymill.llm import queries, sql, warc
from tallymill.llm.__main__ import main
from tallymill.llm.url_filters import apply_url_rules
from tallymill.llm.warc_records import CorruptRecordError, decode_record, encode_record
from tests.llm.conftest import EDGE_CASE_PAGES
from tests.llm.support import make_corpus_df, run_corpus_sql
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES),
        (queries.url_verdicts, sql.URL_VERDICTS),
    ],
    ids=["archive", "urls"],
)
def test_page_queries_match_reference_sql(corpus, answer, query, statement):
    columns, expected = run_corpus_sql(corpus[1], statement)
    assert all(list(row.asDict()) == columns for row in answer(query))
    assert_same_rows(answer(query), expected)


def test_archive_is_valid_warc_and_supports_selective_reads(spark, tmp_path):
    archive_dir = tmp_path / "the archive"
    pages_df = make_corpus_df(spark, "pages", EDGE_CASE_PAGES)
    index_df = warc.write_archive(
        pages_df, str(archive_dir), datetime(2025, 1, 2), file_bytes=4_000
    )
    archives = list(archive_dir.glob("records/*.warc.gz"))
    record_types = {}
    for archive in archives:
        content = gzip.decompress(archive.read_bytes())
        while content:
            header, content = content.split(b"\r\n\r\n", 1)
            version, *lines = header.decode("ascii").split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, content[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
            record_types[fields["WARC-Record-ID"]], content = (
                fields["WARC-Type"],
                content[length + 4 :],
            )
    entries = index_df.collect()
    assert len(archives) > 3 and len(record_types) == len(archives) + len(
        EDGE_CASE_PAGES
    )
    assert all(record_types[entry.record_id] == entry.record_type for entry in entries)
    assert {
        record_types[entry.original_id] for entry in entries if entry.original_id
    } == {"response"}

    page_ids = [5, 9, 11, 13, 14, 130]
    selected_df = index_df.filter(index_df.page_id.isin(page_ids))
    expected = [
        (*page[:2], page[2] or "") for page in EDGE_CASE_PAGES if page[0] in page_ids
    ]
    assert_same_rows(warc.read_pages(index_df, selected_df).collect(), expected)


def test_coalesces_nearby_ranges_up_to_max_read_size():
    max_gap = warc.MAX_GAP_BYTES
    max_read = warc.MAX_READ_BYTES
    ranges = [
        (0, 10),
        (0, 10),
        (10 + max_gap, 5),
        (16 + 2 * max_gap, max_read),
        (16 + 2 * max_gap + max_read, 1),
    ]
    range_groups = warc.coalesce_ranges(
        {"offset": offset, "length": size} for offset, size in ranges
    )
    assert list(map(len, range_groups)) == [3, 1, 1]


def test_decode_record_rejects_corrupt_block():
    record = gzip.decompress(encode_record({"WARC-Record-ID": "<urn:x>"}, b"original"))
    with pytest.raises(CorruptRecordError):
        decode_record(gzip.compress(record.replace(b"original", b"tampered")))


def test_longest_matching_rule_applies_despite_prefix_collisions(split_spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*generate_host_and_path(3, 4), rng.choice(["allow", "block"]))
        for _ in range(500)
    ]
    rules = [rule for rule in rules if rule[:2] != ("c", "/")]
    url_parts = [generate_host_and_path(5, 6) for _ in range(300)]
    expected = []
    for i, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (i, host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:])
        )
    pages_df = make_corpus_df(
        split_spark,
        "pages",
        [(i, "s://" + "".join(p)) for i, p in enumerate(url_parts)],
    )
    rules_df = split_spark.createDataFrame(
        pa.table(list(zip(*rules)), ["host", "path", "verdict"])
    )
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages_df, rules_df, default="block", prefix_bytes=1)
        )
        == expected
    )


def test_handles_incomplete_rules_and_empty_rule_set(spark):
    rules = [
        ("A.NET", None, "block"),
        (None, "/", "block"),
        ("org", "/", "?"),
        ("", "", "block"),
    ]
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*rules)), ["host", "path", "verdict"])
    )
    pages_df = make_corpus_df(
        spark, "pages", [(1, "s://www.a.net"), (2, "s://b.org/"), (3, None)]
    )
    verdicts = collect_sorted_tuples(
        apply_url_rules(pages_df, rules_df), "page_id", "rule", "verdict"
    )
    assert verdicts == [(1, "a.net", "block"), (2, None, "allow"), (3, None, "allow")]
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict"
        )
        == [(None, "allow")] * 3
    )


def test_cli_runs_query(spark, odd_corpus, tmp_path):
    main(["url_verdicts", odd_corpus, "--out", str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(
        EDGE_CASE_PAGES
    )
