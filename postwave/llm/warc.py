"""Web archives as tables of chunks: long payloads never sit whole in one record."""

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.sources.workspace import fresh_dir, written

CHUNK = 100_000
DATE = "2026-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_TYPE = ("record_id string, chunk int, record_type string, refers_to string, payload binary, "
              "payload_bytes long, payload_digest string, last boolean")


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes."""
    digits = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_name(page: Column, part: Column | int = 1) -> Column:
    """Record identifier of a part of a page; pages without an id are called ``none``."""
    number = F.lit(part).cast("string")
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(":"), number, F.lit(">"))


def _records(parts: DataFrame, date: str) -> DataFrame:
    """Archive records, one a row, of rows of ``page_id, url, digest, size, stored_id, revisit, part, parts, piece``."""
    field = lambda key, value, where=F.lit(True): F.when(where, F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))).otherwise("")
    first, last, single = F.col("part") == 1, F.col("part") == F.col("parts"), F.col("parts") == 1
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    field("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Date", F.lit(date)),
        field("WARC-Record-ID", record_name(F.col("page_id"), F.col("part"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"), F.col("url").isNotNull()),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        field("WARC-Profile", F.lit(SAME_PAYLOAD), F.col("revisit")),
        field("WARC-Refers-To", record_name(F.col("stored_id")), F.col("revisit")),
        field("WARC-Segment-Number", F.col("part").cast("string"), ~single),
        field("WARC-Segment-Origin-ID", record_name(F.col("page_id")), ~first),
        field("WARC-Segment-Total-Length", (F.col("size") + F.octet_length("head")).cast("string"), last & ~single),
        field("Content-Type", F.lit("application/http;msgtype=response"), first),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), "block", F.lit("\r\n\r"))                    # the text writer adds the last line feed
    return (parts.withColumn("head", head)
            .withColumn("block", F.concat(F.when(first, F.col("head")).otherwise(""), "piece")).select(record.alias("value")))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, chunk: int = CHUNK, date: str = DATE) -> None:
    """Write ``page_id, url, html`` rows as gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is stored (a null id only if all are null) and the others
    refer to it.  A payload of over ``chunk`` characters continues in further
    segments of the same file, as the format provides.  Null HTML is an empty
    payload; a null address is left out.

    Which pages are stored is decided on rows without HTML, so that copies of a
    frequent page are never gathered with their texts.
    """
    spark, work = pages.sparkSession, fresh_dir(pages.sparkSession, "archive-index")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"),
                         html.alias("html"))
    index = written(spark, pages.drop("html"), f"{work}/pages")
    # Written, so that the joins read it from a plain shuffle, which Spark can split at a frequent digest.
    stored = written(spark, index.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored_id")),
                     f"{work}/stored")

    revisits = (index.where(F.col("size") >= least_bytes).join(stored, "digest")
                .where(~F.col("page_id").eqNullSafe(F.col("stored_id")))
                .select("page_id", "url", "digest", "size", "stored_id", F.lit(True).alias("revisit"),
                        F.lit(1).alias("part"), F.lit(1).alias("parts"), F.lit("").alias("piece")))
    keeper = stored.select(F.col("digest").alias("stored_digest"), "stored_id")
    chosen = (F.col("digest") == F.col("stored_digest")) & F.col("page_id").eqNullSafe(F.col("stored_id"))
    # One pass over a long text; cutting piece by piece would start from its beginning each time.
    pieces = F.when(F.length("html") <= chunk, F.array("html")).otherwise(
        F.regexp_extract_all("html", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0)))
    responses = (pages.join(keeper, chosen, "left").where((F.col("size") < least_bytes) | F.col("stored_digest").isNotNull())
                 .select("page_id", "url", "digest", "size", "stored_id", pieces.alias("pieces"))
                 .select("page_id", "url", "digest", "size", "stored_id", F.lit(False).alias("revisit"),
                         F.size("pieces").alias("parts"), F.posexplode("pieces").alias("part", "piece"))
                 .withColumn("part", F.col("part") + 1))
    _records(responses.unionByName(revisits), date).write.option("lineSep", "\n").text(path, compression="gzip")


def _fields(lines: Iterator[bytes], most: float = float("inf")) -> tuple[dict[bytes, bytes], int]:
    """Header fields by lower-case name up to an empty line or ``most`` bytes, and how many bytes they took."""
    fields, read = {}, 0
    while read < most and (line := next(lines, None)) is not None:
        read += len(line) + 1
        if not line.strip():
            break
        key, _, value = line.partition(b":")
        fields[key.strip().lower()] = value.strip()
    return fields, read


def _pieces(lines: Iterator[bytes], left: int, most: int) -> Iterator[tuple[bytes, bool]]:
    """The next ``left`` bytes in pieces of at most ``most``, each with whether it is the last."""
    held = bytearray()
    while left > 0 and (line := next(lines, None)) is not None:
        held += (line + b"\n")[:left]
        left -= len(line) + 1
        while len(held) > most:
            yield bytes(held[:most]), False
            del held[:most]
    yield bytes(held), left <= 0


def _chunks(lines: Iterator[bytes], most: int) -> Iterator[tuple]:
    """A row per piece of payload, with the payload's length and digest as far as it has been read."""
    digest, size, chunk = hashlib.sha1(), 0, 0
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        fields, _ = _fields(lines)
        kind, left, http = fields[b"warc-type"], int(fields[b"content-length"]), {}
        name = fields.get(b"warc-segment-origin-id", fields[b"warc-record-id"]).decode()
        if fields.get(b"content-type", b"").startswith(b"application/http"):
            http, read = _fields(lines, left)
            left -= read
        if kind == b"response":
            digest, size, chunk = hashlib.sha1(), 0, 0
        whole = b"warc-segment-number" not in fields or b"warc-segment-total-length" in fields
        for piece, end in _pieces(lines, left, most):
            if kind in (b"response", b"continuation"):
                digest.update(piece)
                size += len(piece)
                yield name, chunk, "response", None, piece, size, b32encode(digest.digest()).decode(), end and whole
                chunk += 1
        if kind == b"revisit":
            length = http.get(b"content-length")
            yield (name, 0, "revisit", fields.get(b"warc-refers-to", b"").decode() or None, b"", length and int(length),
                   fields.get(b"warc-payload-digest", b"").decode().partition(":")[2] or None, True)


def read_archives(spark: SparkSession, path: str, chunk: int = CHUNK) -> DataFrame:
    """Payloads of the web archives under ``path`` in chunks of at most ``chunk`` bytes.

    One row per ``record_id`` and ``chunk``: a piece of the payload with the length
    and digest of the payload up to its end; the row marked ``last`` has those of
    the whole, and a record that is cut off has no such row.  Revisits have one row
    without payload: ``refers_to`` names the stored record, the digest is that of its
    payload, and the length the one that the revisit's HTTP header states (else null).
    Other kinds of records are skipped.  Segments of a record must follow each other
    in one file.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("last", pa.bool_())])
        lines = (line for batch in batches for line in batch.column(0).cast(pa.binary()).to_pylist())
        rows, size = [], 0
        for row in _chunks(lines, chunk):
            rows.append(row)
            size += len(row[4])
            if size > 4_000_000 or len(rows) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    # Gzipped files are not split, so each one's lines reach one task in order.
    return spark.read.option("lineSep", "\n").text(path).mapInArrow(parse, CHUNK_TYPE)


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and say how each page is stored."""
    path = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    page = lambda name: F.split(name, ":")[2].try_cast("long")
    return (read_archives(pages.sparkSession, path).where("last")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
