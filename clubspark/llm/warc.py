"""Web archives: one gzip member per record, written and read back in parallel.

Archive files are opened with pyarrow's file systems, so the folder may be local
(shared by all machines) or in an object store that pyarrow knows.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubspark.llm.text import byte_texts
from clubspark.session import python_workers_can_import, scratch_dir

#: Payloads shorter than this are always stored.
LEAST_SHARED_BYTES = 100
#: A new archive file begins when one has grown to this size.
FILE_BYTES = 1_000_000_000
_CHUNK = 1 << 20
_RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload binary, payload_bytes bigint, payload_digest string"
)


def _file(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def one_line(value: str) -> str:
    """A header value cannot hold line ends."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": one_line(uri) if uri is not None else None,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of each gzip member, decompressed as the file is read."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    data = stream.read(_CHUNK)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(wbits=31), []
        data = data or stream.read(_CHUNK)
    if parts:
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> dict:
    """A record's fields and payload; raises ValueError if a length or digest is wrong."""
    head, _, rest = member.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
    length = int(fields["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not {length} bytes long")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not have the stated digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
    }


def write_archives(pages: DataFrame, folder: str) -> int:
    """Writes page_id, url, html as records into archive files in `folder`; returns how many.

    Of pages with one payload of LEAST_SHARED_BYTES or more, the smallest page_id
    is stored in full and the others refer to it.  Null html is an empty payload.
    Pages without an id are left out; rows that share an id and a payload are all
    stored the same way.
    """
    python_workers_can_import(pages.sparkSession)
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).where("page_id IS NOT NULL")
    pages = pages.withColumn("digest", F.when(F.octet_length("html") >= LEAST_SHARED_BYTES, F.sha2("html", 256)))
    payloads = pages.where("digest IS NOT NULL").select("page_id", "digest")
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = payloads.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part, attempt, made, count = task.partitionId(), task.taskAttemptId(), 0, 0
        out = None
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "first")), byte_texts(batch.column("html")))
            for page, url, first, payload in rows:
                if out is None:
                    # Spark's readers pass over names that begin with an underscore, such as those of lost tasks.
                    store, place = _file(f"{folder}/_{part:06d}-{made:04d}-{attempt}")
                    store.create_dir(place.rpartition("/")[0])
                    out = store.open_output_stream(place, compression=None)
                out.write(record(f"urn:page:{page}", url, payload, None if first is None else f"urn:page:{first}", date))
                count += 1
                if out.tell() >= FILE_BYTES:
                    _finish(out, store, place, f"{part:06d}-{made:04d}.warc.gz")
                    out, made = None, made + 1
        if out is not None:
            _finish(out, store, place, f"{part:06d}-{made:04d}.warc.gz")
        yield pa.RecordBatch.from_arrays([pa.array([count], pa.int64())], names=["records"])

    marked = pages.join(revisits, ["page_id", "digest"], "left")
    return marked.mapInArrow(write, "records bigint").agg(F.sum("records")).first()[0] or 0


def _finish(out: pa.NativeFile, store: fs.FileSystem, place: str, name: str) -> None:
    out.close()
    store.move(place, f"{place.rpartition('/')[0]}/{name}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in `folder`; a damaged record stops the job."""
    python_workers_can_import(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, place = _file(path)
            held, size = [], 0
            with store.open_input_stream(place, compression=None) as stream:
                for member in members(stream):
                    held.append(parse(member))
                    size += len(member)
                    if size >= 16 * _CHUNK:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)

    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _RECORD.split(", "))])
    return files.mapInArrow(read, _RECORD)


def archive_report(pages: DataFrame, folder: str) -> DataFrame:
    """Archives the pages in `folder` and reports each record as read back."""
    write_archives(pages, folder)
    number = F.substring_index
    return read_archives(pages.sparkSession, folder).select(
        number("record_id", ":", -1).cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to", ":", -1).cast("bigint").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives in the shared folder and reads them back."""
    return archive_report(spark.read.parquet(f"{tables_dir}/pages.parquet"), f"{scratch_dir(spark, 'warc')}/archives")
