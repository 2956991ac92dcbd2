"""Write web pages to WARC archives and read them back, tolerating corruption.

When validation fails, the reader resynchronizes at the next gzip member or version line that starts
a valid record. Only the corrupt records are lost, and the skipped bytes are logged as a
quarantined gap.

Tasks access archives through Arrow file systems: shared disks, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    conv,
    create_map,
    explode,
    lag,
    least,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm.frames import use_small_batches, left_join_sparse
from tallymart.llm.spans import let
from tallymart.llm.warc_format import Scanner, encode_record
from tallymart.sources.filesystem import HadoopFileSystem, join_path
from tallymart.sources.scratch import staged
from tallymart.sources.task_files import create_file, open_file

_ENTRY_SCHEMA = (
    "file string, offset bigint, length bigint, headers map<string, string>, payload binary, "
    "fault string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096

# The base-32 alphabets used by Spark's conv and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase Base32, as used in WARC headers."""

    def to_base32(hex_digest: Column) -> Column:
        chunks = (
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        return concat(*(lpad(chunk, 8, "0") for chunk in chunks))

    return translate(let(sha1(payload), to_base32), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(*parts: Column) -> Column:
    """Build a deterministic, UUID-formatted record ID from ``parts``."""
    digest = md5(to_json(array(*(part.cast("string") for part in parts))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def page_records(
    pages: DataFrame, date: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build the WARC ``headers`` and ``payload`` for each page (``page_id``, ``url``, ``html``).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is the
    ``response``, and the others become ``revisit`` records that reference it and have no payload.
    The page ID is stored in the ``Page-ID`` header.

    Null HTML becomes an empty payload. The header for a null ID or URL is omitted, and null IDs
    sort first. Rows that tie for the largest ID are all responses, and exact duplicates share a
    record ID. Control characters in a URL are percent-encoded.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn(
        "digest", concat(lit("sha1:"), payload_digest(col("payload")))
    )
    # SHA-1 is vulnerable to collision attacks, so deduplicate payloads on SHA-256.
    key = unhex(sha2("payload", 256))
    payload_groups = (
        pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy(key.alias("key"))
        .agg(
            F.max(struct("page_id", "url")).alias("response"),
            F.count("*").alias("copies"),
        )
    )
    pages = left_join_sparse(
        pages, key, staged(payload_groups.where("copies > 1").drop("copies"))
    )

    response = col("response")
    digest = col("digest")
    is_revisit = response.isNotNull() & ~response.page_id.eqNullSafe(col("page_id"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), digest),
        "WARC-Date": lit(f"{date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(response.page_id, response.url, digest)
        ),
        "Content-Type": when(~is_revisit, "text/html; charset=utf-8"),
        "Page-ID": col("page_id").cast("string"),
    }
    entries = chain.from_iterable((lit(name), value) for name, value in headers.items())
    return pages.select(
        create_map(*entries).alias("headers"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, output_dir: str, compress: bool = True) -> int:
    """Write ``headers`` and ``payload`` to one archive per partition and return the record count.

    ``output_dir`` must not exist yet. An archive gets its final name only once complete, and a
    retried task overwrites its own archive, so executor failures neither drop nor duplicate
    records. A ``_SUCCESS`` marker is written on completion.
    """
    fs = HadoopFileSystem(records.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    uri = fs.qualified(output_dir)
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        count = 0
        with create_file(
            f"{uri}/part-{TaskContext.get().partitionId():06}{suffix}"
        ) as archive:
            for batch in chain([first_batch], batches):
                for headers, payload in zip(batch["headers"], batch["payload"]):
                    archive.write(
                        encode_record(dict(headers.as_py()), payload.as_py(), compress)
                    )
                count += len(batch)
        yield pa.record_batch({"records": [count]})

    use_small_batches(records.sparkSession)
    counts = records.select("headers", "payload").mapInArrow(
        write_partition, "records bigint"
    )
    total = counts.agg(F.sum("records")).first()[0] or 0
    fs.touch(join_path(output_dir, "_SUCCESS"))
    return total


def _iter_scanners(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[tuple[str, int, int, Scanner]]:
    """Yield each split's ``file``, ``start`` and ``end``, with a scanner over its open archive."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["file"]) as archive:
            scanner = Scanner(archive, archive.size(), max_record_bytes)
            yield split["file"], split["start"], split["end"], scanner


def _split_at_record_boundaries(
    archives: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split ``archives`` into independently readable byte ranges of about ``split_bytes``.

    Each split scans for its first record, as in corruption recovery. It may find one embedded in
    another record's payload, so a boundary is accepted only if the previous split ends there. From
    the first boundary that fails this check, the rest of the archive is kept as a single split.
    """

    def find_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, end, scanner in _iter_scanners(batches, max_record_bytes):
            if offsets := scanner.seams(start, end):
                yield pa.record_batch(
                    {"file": [file], "start": offsets[:1], "end": offsets[1:]}
                )

    start, end = col("start"), col("end")
    splits = archives.withColumn(
        "start", explode(sequence(start, end - 1, lit(split_bytes)))
    )
    splits = splits.withColumn("end", least(start + split_bytes, end))
    if not (num_splits := splits.count()):
        return splits.limit(0)
    bounds = staged(
        splits.repartition(num_splits).mapInArrow(find_boundaries, splits.schema)
    )
    window = Window.partitionBy("file").orderBy(start)
    bounds = bounds.withColumn("met", start == lag(end, default=0).over(window))
    bounds = bounds.withColumn("proven", when(bool_and("met").over(window), start))
    grouped = bounds.withColumn("start", F.max("proven").over(window)).groupBy(
        "file", "start"
    )
    return grouped.agg(F.max(end).alias("end")).repartition(num_splits)


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 << 20,
    split_bytes: int = 2 << 30,
) -> DataFrame:
    """Read all valid records and quarantined gaps from the archives at ``path``.

    Each row is a byte range of a ``file``, given by ``offset`` and ``length``; together they cover
    every byte. A record has ``headers``, keyed by lowercase name, and its block as ``payload``. A
    gap has a ``fault`` instead: ``bad_gzip``, ``no_version_line``, ``bad_header``, ``bad_length``,
    ``bad_digest``, ``cut_off``, or ``too_large`` for a record exceeding ``max_record_bytes``.

    An archive contains uncompressed records or one gzip member per record. A typical 1 GB archive
    is streamed by a single task. Archives larger than ``split_bytes`` are split across tasks and
    read twice, with the first pass finding record boundaries. Splitting does not affect the result.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, start, end, scanner in _iter_scanners(batches, max_record_bytes):
            for entry in scanner.entries(start, end):
                rows.append((file, *entry))
                buffered_bytes += len(entry.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.record_batch(list(map(list, zip(*rows))), schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema)

    listing = spark.read.format("binaryFile").load(path)
    archives = listing.selectExpr("path AS file", "0L AS start", "length AS end")
    is_large = col("end") > split_bytes
    splits = _split_at_record_boundaries(
        archives.where(is_large), split_bytes, max_record_bytes
    )
    return (
        archives.where(~is_large)
        .unionByName(splits)
        .mapInArrow(read_splits, _ENTRY_SCHEMA)
    )


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the ``file``, ``offset``, ``length`` and ``fault`` of each unreadable byte range."""
    return entries.where(col("fault").isNotNull()).select(
        "file", "offset", "length", "fault"
    )


def archive_inventory(entries: DataFrame) -> DataFrame:
    """List each record's ``page_id``, ``url``, ``record_type``, payload size and payload digest.

    A revisit inherits ``payload_bytes`` and ``payload_digest`` from its response, whose page ID is
    in ``refers_to``. All three are null if that response is missing.
    """
    headers = col("headers")
    records = entries.where(col("fault").isNull()).select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        lit(None).cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("response_id"),
    )
    records = staged(records)
    non_revisits = records.where("record_type != 'revisit'")
    responses = non_revisits.select(
        col("record_id").alias("response_id"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.where("record_type = 'revisit'").drop(*responses.columns[1:])
    resolved = revisits.join(staged(responses.distinct()), "response_id", "left")
    return non_revisits.unionByName(resolved).drop("record_id", "response_id")
