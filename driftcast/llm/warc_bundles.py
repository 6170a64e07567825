"""WARC archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding a group of whole WARC records, and a
seek table in a skippable frame at its end (the format of the Zstandard project's ``seekable_format``
directory: sizes of every frame, then a footer). Any Zstandard tool can unpack it from start to end; a
reader that wants one record seeks to its frame, unpacks only that, and cuts the record out.

Records with the same payload are written once: the record with the smallest id is a ``response``, the
others are ``revisit`` records that refer to it. The index maps every record to its bundle, its frame
and its place in the frame.

Tasks write bundles through pyarrow's file systems, so the folder may be on any shared storage. Each
attempt writes a file of its own and the index names only those of attempts that succeeded.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcast.session import new_work_dir, reliable_checkpoint

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
LEAST_SHARED_BYTES = 100
SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_key string, page_id long, path string, frame_at long, frame_size long, at long, size long"


def record(kind: str, key: str, url: str | None, page_id: int | None, payload: bytes, digest: str,
           refers_to: int | None) -> bytes:
    """One WARC/1.1 record. The block of a revisit is empty; its headers name the page it repeats."""
    block = b"" if kind == "revisit" else payload
    clean = "".join(c for c in url or "" if c.isprintable() and c != " ")
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{key}>"), ("WARC-Target-URI", clean),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha256:{digest}"),
               ("X-Page-ID", "" if page_id is None else str(page_id))]
    if kind == "revisit":
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("X-Refers-To-Page-ID", str(refers_to))]
    headers.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


class BundleWriter:
    """Writes frames of whole records to one file and the seek table at its end."""

    def __init__(self, folder: str, name: str) -> None:
        self.path = f"{folder}/{name}.warc.zst"
        system, inner = fs.FileSystem.from_uri(self.path) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), self.path)
        self.file = system.open_output_stream(inner, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.at = 0
        self.pending: list[bytes] = []
        self.pending_size = 0
        self.waiting: list[tuple] = []
        self.index: list[tuple] = []

    def add(self, key: str, page_id: int | None, raw: bytes) -> None:
        if self.pending and self.pending_size + len(raw) > FRAME_BYTES:
            self.close_frame()
        self.waiting.append((key, page_id, self.pending_size, len(raw)))
        self.pending.append(raw)
        self.pending_size += len(raw)

    def close_frame(self) -> None:
        if self.pending:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.pending))
            self.file.write(packed)
            self.index += [(k, p, self.path, self.at, len(packed), at, size) for k, p, at, size in self.waiting]
            self.frames.append((len(packed), self.pending_size))
            self.at += len(packed)
            self.pending, self.pending_size, self.waiting = [], 0, []

    def close(self) -> list[tuple]:
        """Finish the file; returns the index rows of its records."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()
        return self.index


def read_seek_table(tail: bytes) -> list[tuple[int, int]]:
    """(packed size, size) of every frame, from the last bytes of a bundle."""
    count, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != SEEK_MAGIC:
        raise ValueError("not a seekable bundle")
    return list(struct.iter_unpack("<II", tail[-9 - 8 * count:-9]))


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, url_col: str) -> DataFrame:
    """Add digest and ``refers_to``: the smallest id with the same payload, where that is another page
    and the payload has at least ``LEAST_SHARED_BYTES`` bytes."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("k")).where("k > 1").select("digest", "first"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(shared, "digest", "left").withColumn("refers_to", refers_to).drop("first")


def write_bundles(pages: DataFrame, folder: str, id_col: str = "page_id", payload_col: str = "html",
                  url_col: str = "url") -> DataFrame:
    """Write one record per row to bundles in ``folder`` and return their index.

    A NULL payload is written as an empty one. Rows that repeat an id get records of their own; if they
    share the smallest id of a payload, each is a response.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        names = [c.split()[0] for c in INDEX.split(", ")]
        for batch in batches:
            for r in batch.itertuples():
                writer = writer or BundleWriter(folder, uuid.uuid4().hex)
                page_id, refers_to = (None if x is None else int(x) for x in (r.page_id, r.refers_to))
                key = str(uuid.uuid4())
                kind = "response" if refers_to is None else "revisit"
                writer.add(key, page_id, record(kind, key, r.url, page_id, bytes(r.payload), r.digest, refers_to))
                if writer.at >= BUNDLE_BYTES:
                    yield pd.DataFrame(writer.close(), columns=names, dtype=object)
                    writer = None
        if writer:
            yield pd.DataFrame(writer.close(), columns=names, dtype=object)

    # As text, ids stay exact: a column of numbers with a NULL in it would reach pandas as fractions.
    rows = with_revisits(pages, id_col, payload_col, url_col).withColumns(
        {c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return reliable_checkpoint(rows.mapInPandas(write, INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """(page_id, type, refers_to, digest, payload) of the records in ``index``, each frame unpacked once."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, frame = None, b""
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                if (r.path, r.frame_at) != at:
                    at = (r.path, r.frame_at)
                    remote = "://" in r.path or r.path.startswith("file:")
                    system, inner = fs.FileSystem.from_uri(r.path) if remote else (fs.LocalFileSystem(), r.path)
                    with system.open_input_file(inner) as f:
                        frame = zstandard.ZstdDecompressor().decompress(f.read_at(r.frame_size, r.frame_at))
                headers, block = parse_record(frame[r.at:r.at + r.size])
                number = lambda name: int(headers[name]) if headers.get(name) else None
                rows.append((number("X-Page-ID"), headers["WARC-Type"], number("X-Refers-To-Page-ID"),
                             headers["WARC-Payload-Digest"].removeprefix("sha256:"), block))
            yield pd.DataFrame(rows, columns=["page_id", "type", "refers_to", "digest", "payload"], dtype=object)

    frames = index.repartition("path", "frame_at").sortWithinPartitions("path", "frame_at", "at")
    return frames.mapInPandas(read, "page_id long, type string, refers_to long, digest string, payload binary")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive pages, read the archives back, and describe each page as found in them:
    (page_id, payload_bytes, payload_digest, record_type, refers_to).

    The size and digest of a revisit are those of the response it refers to, checked by digest.
    """
    folder = folder or new_work_dir(pages.sparkSession, "warc")
    found = reliable_checkpoint(read_records(write_bundles(pages, folder)).select(
        "page_id", "type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("size"),
        F.sha2("payload", 256).alias("own")))
    kept = (found.where("type = 'response'").groupBy(F.col("page_id").alias("refers_to"), F.col("own").alias("digest"))
            .agg(F.first("size").alias("full")))
    return (found.join(kept, ["refers_to", "digest"], "left")
            .select("page_id", F.when(F.col("type") == "response", F.col("size")).otherwise(F.col("full")).alias("payload_bytes"),
                    F.when(F.col("type") == "response", F.col("own")).otherwise(F.col("digest")).alias("payload_digest"),
                    F.col("type").alias("record_type"), "refers_to"))
