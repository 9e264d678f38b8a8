"""Write WARC archives and read records by index.

An archive is a directory of `.warc.gz` files plus a Parquet `index`, written last, that stores the
file, offset, length, URL and payload digest of every record. To read, select index rows with any
filter or join; only their byte ranges are fetched, coalesced into a few large reads.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.functions.columns import record
from tallymill.functions.numbers import floor_div
from tallymill.llm import warc_records, workers
from tallymill.llm.corpus import null_to_empty
from tallymill.llm.warc_records import RESPONSE, REVISIT, CorruptRecordError
from tallymill.llm.workers import Batches
from tallymill.operators.ordering import with_group_row_number
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize
from tallymill.sources import files

# Reading through a gap up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 1 << 20

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive and return its index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is
    stored as a response, and the rest become revisit records that reference it. Null IDs sort
    last, ties are broken by URL, and among identical rows exactly one becomes the response.
    Null `html` is written as an empty payload. `captured_at` is in UTC. Empty input produces an
    empty index, and extra columns are ignored.

    Pages are written without a shuffle, unless there are too many duplicate digests to broadcast.
    """
    folder = workers.resolve_new_dir(pages.sparkSession, folder)
    payload = null_to_empty("html").cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    write = partial(
        _write_files, folder, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", file_bytes
    )
    flagged = _with_originals(df, min_revisit_bytes)
    workers.map_batches(flagged, write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(pages.sparkSession, folder)


def _with_originals(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` page for each duplicated payload and an `is_revisit` flag."""
    sort_key = record(no_id=F.col("page_id").isNull(), page_id="page_id", url="url")
    duplicates = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest", sort_key.alias("original"))
        .agg(F.count("*").alias("claimants"))
        .groupBy("payload_digest")
        .agg(
            F.min(F.struct("original", "claimants")).alias("first"),
            F.sum("claimants").alias("n"),
        )
        .filter(F.col("n") > 1)
        .select("payload_digest", "first.*")
    )
    duplicates = materialize(duplicates, "originals")
    flagged = skew_join(df, duplicates, ["payload_digest"])
    flagged = flagged.withColumn(
        "is_revisit", F.coalesce(sort_key != F.col("original"), F.lit(False))
    )
    has_ties = F.coalesce(F.col("claimants") > 1, F.lit(False))
    if duplicates.filter(has_ties).isEmpty():
        return flagged
    is_tied = has_ties & ~F.col("is_revisit")
    numbered = with_group_row_number(
        flagged.filter(is_tied), "copy", ["payload_digest"], ["page_id"]
    )
    resolved = numbered.withColumn("is_revisit", F.col("copy") > 1).drop("copy")
    return flagged.filter(~is_tied).unionByName(resolved)


def _write_files(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    pages = workers.iter_rows(batches)
    # Each file consumes pages from the shared iterator until it reaches the size limit.
    index_rows = (
        _write_file(folder, date, file_bytes, chain([first], pages)) for first in pages
    )
    return _to_record_batches(chain.from_iterable(index_rows), _INDEX_SCHEMA)


def _write_file(
    folder: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    name = f"{workers.new_file_name()}.warc.gz"
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with workers.create_file(f"{folder}/records/{name}") as archive:
        offset = archive.write(
            warc_records.encode_record(warcinfo, b"software: tallymill\r\n")
        )
        for page in pages:
            # Derive an original's ID from its payload digest so other tasks can reference it.
            digest_id = page["original"] and _record_id(folder, page["payload_digest"])
            offset_id = _record_id(folder, f"{name}/{offset}")
            if page["is_revisit"]:
                page.update(
                    record_type=REVISIT, record_id=offset_id, original_id=digest_id
                )
            else:
                page.update(
                    record_type=RESPONSE,
                    record_id=digest_id or offset_id,
                    original_id=None,
                )
            page.update(
                file=name,
                offset=offset,
                length=archive.write(_encode_page_record(page, date)),
            )
            yield {column: page[column] for column in _INDEX_SCHEMA.names}
            offset += page["length"]
            if offset >= file_bytes:
                return


def _record_id(folder: str, name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}/{name}').urn}>"


def _encode_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = warc_records.http_head(len(page["payload"]))
    if not page["is_revisit"]:
        return warc_records.encode_record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": warc_records.REVISIT_PROFILE,
        "WARC-Refers-To": page["original_id"],
        "WARC-Refers-To-Target-URI": warc_records.header_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return warc_records.encode_record(fields | revisit_fields, http_header)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's index, expanding each record's `file` to a full path."""
    records_dir = F.lit(f"{files.qualify_path(spark, folder)}/records/")
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    return index.withColumn("file", F.concat(records_dir, "file"))


def read_records(selected: DataFrame) -> DataFrame:
    """Read the stored record for each selected index row; revisits have a null `payload`.

    The other columns are `page_id`, `url`, `record_type`, `record_id` and, for revisits,
    `original_id`. Duplicate index rows produce duplicate records. A corrupt record fails the job.
    """
    ranges = (
        selected.select("file", "offset", "length", "url", "record_id")
        .repartition("file", floor_div("offset", MAX_READ_BYTES))
        .sortWithinPartitions("file", "offset")
    )
    return workers.map_batches(ranges, _read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(index: DataFrame, selected: DataFrame) -> DataFrame:
    """Read `page_id`, `url` and `html` for the selected index rows, resolving revisits.

    Each referenced original is fetched once for all of its revisits, even if it is not selected.
    """
    original_ids = (
        selected.select(F.col("original_id").alias("record_id")).dropna().distinct()
    )
    originals = read_records(index.join(original_ids, "record_id", "left_semi"))
    resolved = resolve_revisits(
        read_records(selected), originals, ["payload"], keys_from=selected
    )
    return resolved.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def resolve_revisits(
    records: DataFrame,
    originals: DataFrame,
    columns: list[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Fill each revisit's `columns` from its original, whose `page_id` is added as `refers_to`."""
    # Responses join on their own ID to avoid skew from a null join key.
    join_key = F.coalesce("original_id", "record_id")
    responses = originals.filter(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("wanted"),
        F.struct("page_id", *columns).alias("original"),
    )
    keys = (records if keys_from is None else keys_from).select(
        join_key.alias("wanted")
    )
    joined = skew_join(
        records.withColumn("wanted", join_key), responses, ["wanted"], keys_from=keys
    )
    is_revisit = F.col("record_type") == REVISIT
    original = F.col("original")
    resolved = {
        name: F.when(is_revisit, original[name]).otherwise(F.col(name))
        for name in columns
    }
    resolved["refers_to"] = F.when(is_revisit, original["page_id"])
    return joined.withColumns(resolved).drop("wanted", "original")


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, so each group takes a single range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end(group[-1]) > MAX_GAP_BYTES
            or _end(entry) - group[0]["offset"] > MAX_READ_BYTES
            or len(group) == _BATCH_ROWS
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _read_ranges(batches: Batches) -> Batches:
    by_file = groupby(workers.iter_rows(batches), key=lambda entry: entry["file"])
    return _to_record_batches(
        chain.from_iterable(_read_file(*group) for group in by_file), _RECORD_SCHEMA
    )


def _read_file(path: str, entries: Iterable[dict]) -> Iterator[dict]:
    with workers.open_file(path) as archive:
        for group in coalesce_ranges(entries):
            start = group[0]["offset"]
            content = archive.read_at(_end(group[-1]) - start, start)
            for entry in group:
                member = content[entry["offset"] - start : _end(entry) - start]
                fields, block = warc_records.decode_record(member)
                if fields["WARC-Record-ID"] != entry["record_id"]:
                    raise CorruptRecordError(
                        f"{path} has another record at {entry['offset']}"
                    )
                is_response = fields["WARC-Type"] == RESPONSE
                yield {
                    "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                    "url": entry["url"],
                    "record_type": fields["WARC-Type"],
                    "record_id": fields["WARC-Record-ID"],
                    "original_id": fields.get("WARC-Refers-To"),
                    "payload": (
                        warc_records.http_payload(block) if is_response else None
                    ),
                }


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
