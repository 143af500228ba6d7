"""Web archives (WARC 1.1): writing captures and assembling them again.

A capture is several records: the response (or a revisit that points to an
equal one), the request and metadata.  They may lie anywhere in an archive and
name each other in ``WARC-Concurrent-To``.  Reading joins them through these
names into one nested row for each capture.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from jobshore.llm.frames import cut
from jobshore.llm.words import slices
from jobshore.session import qualified, ship_package

FILE_BYTES = 64 << 20  # a file is closed when its compressed records reach this
DATE = "2020-01-01T00:00:00Z"  # of captures without a time
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

UNPACKED_AT_ONCE = 64 << 10  # what follows a member is copied no further than this
CAPTURES = ("response", "revisit", "resource")
RECORD = ("record_id string, type string, concurrent_to array<string>, uri string, date string, "
          "payload_digest string, refers_to string, payload_bytes long, payload binary, http_head string")


def record(kind: str, record_id: str, uri: str, block: bytes, content_type: str, **more: str | None) -> bytes:
    """One record as a gzip member; ``more`` are further WARC- headers."""
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Target-URI: {uri}", f"WARC-Date: {DATE}"]
    head += [f"WARC-{name.replace('_', '-')}: {value}" for name, value in more.items() if value]
    head += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def capture_records(capture: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """Response or revisit, request and metadata of one capture."""
    uri = "".join((uri or "").split())
    own = f"urn:capture:{capture}"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = HTTP_HEAD.format(len(payload)).encode()
    http = "application/http; msgtype="
    if refers_to is None:
        main = record("response", own, uri, head + payload, http + "response", Payload_Digest=digest)
    else:
        main = record("revisit", own, uri, head, http + "response", Payload_Digest=digest,
                      Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      Refers_To=f"<urn:capture:{refers_to}>")
    return (record("request", own + ":request", uri, f"GET {uri} HTTP/1.1\r\n\r\n".encode(), http + "request",
                   Concurrent_To=f"<{own}>")
            + main + record("metadata", own + ":metadata", uri, f"capture: {capture}\r\n".encode(),
                            "application/warc-fields", Concurrent_To=f"<{own}>"))


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        context = TaskContext.get()
        files: list[str] = []
        parts: list[bytes] = []
        size = 0

        def close() -> None:
            # Whole under the attempt's own name first, so that a repeated task
            # replaces the file by an equal one.
            name = f"captures-{context.partitionId():07d}-{len(files):05d}.warc.gz"
            own = f"{path}/_{context.taskAttemptId()}-{name}"
            with store.open_output_stream(own, compression=None) as out:
                out.writelines(parts)
            store.move(own, f"{path}/{name}")
            files.append(name)
            parts.clear()

        for batch in slices(batches, "payload"):
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                parts.append(capture_records(*row))
                size += len(parts[-1])
                if size >= FILE_BYTES:
                    close()
                    size = 0
        if parts:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], names=["file"])
    return run


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_captures(pages: DataFrame, folder: str, id_col: str = "page_id", uri: str = "url",
                   payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Writes every row as a capture into ``folder``, a new folder that all
    executors reach; returns the names of the files, ``file``.

    Of rows with one payload of at least ``least_bytes`` bytes, that with the
    largest id is stored as a response and the others as revisits of it.  A
    null payload is empty.  Ids should be unique: rows with one id, or
    without, make captures of one name.
    """
    ship_package(pages.sparkSession)
    folder = qualified(pages.sparkSession, folder)
    store, path = _store(folder)
    store.create_dir(path)
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    digests = cut(pages.select(F.col(id_col).alias("id"), F.sha1(body).alias("digest"),
                               (F.octet_length(body) >= least_bytes).alias("long")))
    last = cut(digests.filter("long").groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n"))
               .filter("n > 1"))
    revisits = (digests.filter("long").join(last, "digest").filter("id < last").select("id", "last"))
    captures = pages.select(F.col(id_col).alias("id"), F.col(uri).alias("uri"), body.alias("payload"))
    return cut(captures.join(revisits, "id", "left")
               .select(F.col("id").cast("string"), "uri", "payload", F.col("last").cast("string"))
               .mapInArrow(_write(folder), "file string"))


def _members(data: memoryview) -> Iterator[bytes]:
    """The contents of each gzip member in turn; what isn't packed comes as it is."""
    while len(data):
        if bytes(data[:2]) != b"\x1f\x8b":
            yield bytes(data)
            return
        unpacker, parts, at = zlib.decompressobj(wbits=31), [], 0
        while not unpacker.eof and at < len(data):
            parts.append(unpacker.decompress(data[at:at + UNPACKED_AT_ONCE]))
            at += UNPACKED_AT_ONCE
        yield b"".join(parts)
        data = data[min(at, len(data)) - len(unpacker.unused_data):]


def _records(data: memoryview) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (lower-case names) and block of each record, packed or plain."""
    buffer = b""
    for member in _members(data):
        buffer, at = buffer + member if buffer else member, 0
        while (head_end := buffer.find(b"\r\n\r\n", at)) >= 0:
            headers: dict[str, list[str]] = {}
            for line in buffer[at:head_end].decode(errors="replace").strip().split("\r\n")[1:]:
                name, _, value = line.partition(":")
                headers.setdefault(name.strip().lower(), []).append(value.strip())
            start, length = head_end + 4, int(headers.get("content-length", ["0"])[0])
            if len(buffer) < start + length:
                break  # it goes on in the next member; at the file's end it is left out
            yield headers, buffer[start:start + length]
            at = start + length
            while buffer[at:at + 2] == b"\r\n":
                at += 2
        buffer = buffer[at:]


def _read(payloads: bool):
    """Reads archives into ``RECORD`` rows; without ``payloads``, captures come without theirs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            *[(n, pa.string()) for n in ("record_id", "type")], ("concurrent_to", pa.list_(pa.string())),
            *[(n, pa.string()) for n in ("uri", "date", "payload_digest", "refers_to")],
            ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("http_head", pa.string())])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for headers, block in _records(memoryview(content.as_buffer())):
                    def first(name: str) -> str | None:
                        return headers.get(name, [None])[0]

                    head, payload, length = None, block, len(block)
                    if (first("content-type") or "").startswith("application/http"):
                        raw, _, payload = block.partition(b"\r\n\r\n")
                        head, length = raw.decode(errors="replace"), len(payload)
                        if first("warc-type") == "revisit":  # the head tells the payload's length
                            payload = None
                            length = next((int(line.split(":")[1]) for line in head.split("\r\n")
                                           if line.lower().startswith("content-length:")), None)
                    if not payloads and first("warc-type") in CAPTURES:
                        payload = head = None
                    rows.append({
                        "record_id": (first("warc-record-id") or "").strip("<>"), "type": first("warc-type"),
                        "concurrent_to": [v.strip("<>") for v in headers.get("warc-concurrent-to", [])],
                        "uri": first("warc-target-uri"), "date": first("warc-date"),
                        "payload_digest": (first("warc-payload-digest") or "").rpartition(":")[2] or None,
                        "refers_to": (first("warc-refers-to") or "").strip("<>") or None,
                        "payload_bytes": length, "payload": payload, "http_head": head})
                    size += len(payload or b"") + 1000  # its headers
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_captures(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """One nested row for each response, revisit or resource in the folder's
    archives: its own fields, ``request`` (null if there is none) and
    ``metadata``, an array.

    Either record may name the other as
    concurrent; records that name no capture are left out.  ``files`` (column
    ``file``) are those to read, such as ``write_captures`` returns: a failed
    attempt may have left others.
    """
    ship_package(spark)
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "[!_]*.warc*").load(folder)
    if files is not None:  # one short name for some 64 MB of archives
        stored = stored.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(
            F.broadcast(files), "file", "left_semi")
    # What the records say of each other is read first and kept; payloads are
    # read once more, on their way to the assembled rows.
    heads = cut(stored.select("content").mapInArrow(_read(payloads=False), RECORD).select(
        "record_id", "concurrent_to", "type", F.col("payload").cast("string").alias("fields"), "http_head"))
    others = heads.filter(F.col("type").isin("request", "metadata"))
    captures = stored.select("content").mapInArrow(_read(payloads=True), RECORD).filter(F.col("type").isin(*CAPTURES))
    named_by_capture = heads.filter(F.col("type").isin(*CAPTURES)).select(
        F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture"))
    parts = (others.select(F.explode("concurrent_to").alias("capture"), "record_id", "type", "fields", "http_head")
             .unionByName(others.join(named_by_capture, "record_id").select(
                 "capture", "record_id", "type", "fields", "http_head")).distinct())
    parts = parts.groupBy("capture").agg(
        F.min(F.when(F.col("type") == "request", F.struct("record_id", "http_head"))).alias("request"),
        F.array_sort(F.collect_list(F.when(F.col("type") == "metadata", F.struct("record_id", "fields")))).alias("metadata"))
    return captures.join(parts.withColumnRenamed("capture", "record_id"), "record_id", "left").drop("concurrent_to")
