"""Write pages as WARC archives with deduplicated payloads, and read archives that may be corrupt."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthscope.llm.arrays import BLOCK_BYTES, split_batches
from hearthscope.llm.frames import (
    join_lookup_table,
    as_bytes,
    as_long_id,
    map_batches,
    sha256,
)
from hearthscope.llm.taskfiles import create_output_folder, open_file, whole_file
from hearthscope.llm.warc_records import Gap, Record, encode_record, scan_archive
from hearthscope.operators.joins import skew_join
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.workspace import materialize_as_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("damage", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int | None = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> int:
    """Write one record per row to the empty folder `path`, one archive per task, and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id is written as a response
    and the others as revisits of it. A revisit never refers to a null id. Rows with the same id and payload each get a
    record, with the same type and record id. A null page has an empty payload, and long pages are not truncated. A null
    URL becomes `about:blank`, and other URLs are percent-encoded where needed. Empty input produces no archive.

    A retried task overwrites its own file, and a `_SUCCESS` marker is written on completion.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, path)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = "warc" if compression_level is None else "warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if first_row := next(rows, None):
            n_records = 0
            with whole_file(
                f"{folder}/pages-{TaskContext.get().partitionId():06d}.{suffix}"
            ) as file:
                for row in chain([first_row], rows):
                    file.write(_encode_page_record(row, date, compression_level))
                    n_records += 1
            yield pa.record_batch({"n_records": [n_records]})

    captures = pages.select(
        as_long_id(id_col).alias("page_id"),
        as_bytes(url_col).alias("url"),
        as_bytes(html_col).alias("payload"),
    ).withColumn("digest", sha256(F.col("payload")))
    originals = (
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .drop("n_rows")
    )
    record_counts = map_batches(
        join_lookup_table(captures, materialize_as_table(originals), "digest", "left"),
        write_partition,
        "n_records long",
    )
    n_records = record_counts.agg(F.sum("n_records")).first()[0] or 0
    FileSystem(spark, folder).create_text(f"{folder}/_SUCCESS", "")
    return n_records


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = 1 << 30,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read all valid records and corrupt byte ranges (gaps) from the `.warc` and `.warc.gz` files under `path`.

    Every row has `file`, `offset` and `length`, and together the rows cover all bytes. For a gap, `damage` names the
    first failed check. A record has a null `damage`, plus `record_type`, `record_id`, `refers_to`, `page_id`, `url`,
    `date` and the `payload` without HTTP headers. Validation covers the gzip CRC, version line, mandatory fields,
    length and digest. A record or gzip member over `max_record_bytes` is also reported as a gap. Each file is streamed
    by a single task. A gzip member is buffered in full and lost in full if corrupt, so archives should use one member
    per record, as the standard recommends.

    For very large archives, `split_bytes` reads each file in splits of that size and returns the same rows. The read
    fails if a split would start inside a payload that is itself an archive stored verbatim.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["path"]) as file:
                for entry in scan_archive(
                    file, max_record_bytes, split["start"], split["stop"]
                ):
                    rows.append({"file": split["path"], **_columns(entry)})
                    n_bytes += 512 + len(rows[-1].get("payload", b""))
                    if n_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    # Spark lists the files and partitions them by size. It doesn't open them unless the content column is selected.
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return map_batches(
        _plan_file_splits(files, split_bytes),
        read_partition,
        from_arrow_schema(_ENTRY_SCHEMA),
    )


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the `file`, `offset`, `length` and `damage` of each byte range quarantined by `read_archives`."""
    return entries.where(F.col("damage").isNotNull()).select(
        "file", "offset", "length", "damage"
    )


def resolve_revisits(
    entries: DataFrame, inherited: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Return responses and revisits, filling each revisit's `inherited` columns and `original_id` from its response.

    These columns are null if the referenced response is missing. `entries` is read more than once.
    """
    responses, revisits = (
        entries.where(F.col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = responses.select("record_id", "page_id", *inherited).toDF(
        "refers_to", "original_id", *inherited
    )
    # Filter to the revisited responses first, so that only their payloads are shuffled.
    revisited_hashes = materialize_as_table(
        revisits.select(F.xxhash64("refers_to").alias("wanted")).distinct()
    )
    originals = join_lookup_table(
        originals.withColumn("wanted", F.xxhash64("refers_to")),
        revisited_hashes,
        "wanted",
    ).drop("wanted")
    resolved = skew_join(
        revisits.drop(*inherited),
        originals.dropDuplicates(["refers_to"]),
        "refers_to",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _plan_file_splits(files: DataFrame, split_bytes: int | None) -> DataFrame:
    """Return `path`, `start` and `stop` for whole files, or for splits with about `split_bytes` per partition."""
    if split_bytes is None:
        return files.select(
            "path", F.lit(0).alias("start"), F.col("length").alias("stop")
        )
    if split_bytes < 1:
        raise ValueError("a range must hold at least one byte")
    start = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
        )
    )
    splits = files.select("path", start.alias("start")).withColumn(
        "stop", F.col("start") + split_bytes
    )
    return splits.repartition(
        1 + (files.agg(F.sum("length")).first()[0] or 0) // split_bytes, "path", "start"
    )


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    """Build a deterministic record id, so that a revisit can reference a response that isn't written yet."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}').urn}>"


def _encode_page_record(page: dict, date: str, compression_level: int | None) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation) or PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original_id"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    return encode_record(headers, block, compression_level)


def _columns(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    page_id = entry.headers.get("page-id", "")
    is_int64 = (
        len(page_id) <= 20
        and page_id.removeprefix("-").isdecimal()
        and -(1 << 63) <= int(page_id) < 1 << 63
    )
    return {
        "offset": entry.offset,
        "length": entry.length,
        "record_type": entry.headers["warc-type"],
        "record_id": entry.headers["warc-record-id"],
        "refers_to": entry.headers.get("warc-refers-to"),
        "page_id": int(page_id) if is_int64 else None,
        "url": entry.headers.get("warc-target-uri"),
        "date": entry.headers["warc-date"],
        "payload": entry.payload,
    }
