"""Web archives (WARC): write pages as gzip-compressed records, and read such archives back.

Every record is a gzip member of its own, as archive tools expect, so a reader can start at any
record. Pages whose payload another record holds already are written as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.joins import join_groups
from tessera.session import scratch_path

#: An archive file has up to ``FILE_PARTS`` parts, each of records of about ``PART_BYTES`` bytes in
#: all. Readers hold one file at a time.
FILE_PARTS, PART_BYTES = 8, 8 << 20

#: Bytes of an archive that are decompressed in one step.
_STEP = 1 << 18
#: Bytes of records that a task hands on at once.
_FLUSH = 16 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member without content. It ends in a zero byte.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """(id, payload, refers_to, ...) of every page, with all other columns of ``pages``.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest id holds the
    payload and ``refers_to`` is NULL; the others refer to it. A NULL payload counts as empty.
    Where the largest id repeats, each of its rows holds the payload; rows without an id refer to
    one with an id. A column named ``refers_to`` is replaced.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    whole = pages.select(F.struct(*[payload.alias(c) if c == payload_col else F.col(c) for c in pages.columns]).alias("page"))
    own = F.col("page")[payload_col]
    rows = whole.withColumn("content", F.when(F.octet_length(own) >= least_bytes, F.sha2(own, 256)))
    # Only payloads held more than once are joined back. They are written first, so that the join
    # is planned by their true size.
    shared = rows.where("content IS NOT NULL").groupBy("content").agg(F.max(F.col("page")[id_col]).alias("holder"), F.count("*").alias("copies"))
    folder = scratch_path(pages.sparkSession, "shared-payloads")
    shared.where("copies > 1").write.parquet(folder)
    shared = pages.sparkSession.read.schema(shared.schema).parquet(folder)
    joined = join_groups(rows, shared, "content", "copies", F.xxhash64(F.col("page")[id_col]), "left")
    refers_to = F.when(~F.col("page")[id_col].eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")
    return joined.select(*[F.col("page")[c].alias(c) for c in pages.columns if c != "refers_to"], refers_to)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member holding a ``response`` record, or a ``revisit`` without payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write pages (as ``with_revisits`` gives them) as archives whose size does not follow that of the input.

    Spark's text sink writes the files, so they reach any store that Spark reaches and survive
    lost executors. It ends each row with a separator: here the zero byte in which a gzip member
    of less than 16 MB ends anyway. After a larger one follows an empty member to provide it.
    """

    def part(members: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([b"".join(members)[:-1]], pa.binary())], ["members"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written, size = [], 0
            for row in zip(*batch.columns, strict=True):
                member = record_bytes(*(value.as_py() for value in row), date)
                member += b"" if member[-1] == 0 else _EMPTY_MEMBER
                written.append(member)
                size += len(member)
                if size > PART_BYTES:
                    yield part(written)
                    written, size = [], 0
            if written:
                yield part(written)

    columns = [F.col(id_col).cast("long"), F.col(url_col), F.col(payload_col).cast("binary"), F.col("refers_to").cast("long")]
    members = pages.select(*columns).mapInArrow(run, "members binary")
    members.select(F.col("members").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_PARTS).text(folder)


def members(archive: bytes) -> Iterator[bytes]:
    """The content of every gzip member, decompressed step by step; empty members are passed over."""
    data, at = memoryview(archive), 0
    while at < len(data):
        unpack, found = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            step = data[at : at + _STEP]
            found.append(unpack.decompress(step))
            at += len(step) - len(unpack.unused_data)
        if content := b"".join(found):
            yield content


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and the block, as long as Content-Length says."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"not one whole record: {head[:200]!r}")
    return fields, rest[:length]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, read one after the other.

    Returns (record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest,
    payload, intact). Length and digest (SHA-1, hexadecimal) are of the full payload, also for
    revisits, whose ``payload`` is NULL. ``intact`` says whether the digests in the record agree with
    its bytes. A record that is cut off or framed wrongly is an error. An empty folder gives no rows.
    """

    def digest(field: str | None) -> str | None:
        return base64.b32decode(field.removeprefix("sha1:")).hex() if field else None

    def record(content: bytes) -> dict:
        fields, block = parse_record(content)
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        stated = digest(fields.get("warc-payload-digest"))
        own = None if revisit else hashlib.sha1(payload).hexdigest()
        sent = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
        return {
            "record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_bytes": sent if revisit else len(payload), "payload_digest": own or stated,
            "payload": None if revisit else payload,
            "intact": hashlib.sha1(block).hexdigest() == digest(fields.get("warc-block-digest")) and own in (None, stated),
        }

    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("intact", pa.bool_()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for content in members(archive.as_buffer()):
                    rows.append(record(content))
                    size += len(content)
                    if size > _FLUSH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        run, "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, intact boolean"
    )
