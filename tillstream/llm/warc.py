"""Write pages as WARC archives and read them back.

An archive is a file of gzip members, one for each record. The reader goes
through it in order with little memory: it inflates a member piece by piece,
takes the block's length from the header and checks the payload's digest.
A payload that several pages share is stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrow import map_batches
from tillstream.session import new_work_dir

PIECE = 1 << 16
RECORD_ID = "<urn:page:%s>"
WRITTEN = "path string, records long"
READ = ("id string, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to string, payload binary")


def digest(payload: bytes) -> str:
    """The bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, lines: dict[str, str]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in lines.items()), "", ""]).encode()


def format_record(page_id: str, url: str, payload: bytes, refers_to: str | None, date: str,
                  level: int = 1) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                         "Content-Length": str(len(payload))})
    kind = "response" if refers_to is None else "revisit"
    lines = {"WARC-Type": kind, "WARC-Record-ID": RECORD_ID % page_id, "WARC-Date": date,
             "WARC-Target-URI": " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
             "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        lines |= {"WARC-Refers-To": RECORD_ID % refers_to, "WARC-Profile":
                  "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    packer = zlib.compressobj(level, wbits=31)
    lines["Content-Length"] = str(len(block))
    return (packer.compress(_headers("WARC/1.1", lines)) + packer.compress(block)
            + packer.compress(b"\r\n\r\n") + packer.flush())


class _Member:
    """The inflated bytes of one gzip member, read on demand."""

    def __init__(self, file, rest: bytes):
        self.file, self.rest, self.unpacker, self.data = file, rest, zlib.decompressobj(31), b""
        self.inflated = 0

    def seen(self) -> int:
        """Inflated bytes handed out so far."""
        return self.inflated - len(self.data)

    def more(self) -> bool:
        while not self.unpacker.eof:
            packed = self.rest or self.file.read(PIECE)
            if not packed:
                raise ValueError("the archive ends inside a record")
            data = self.unpacker.decompress(packed, PIECE)
            self.rest = self.unpacker.unconsumed_tail
            if data:
                self.data += data
                self.inflated += len(data)
                return True
        return False

    def head(self) -> tuple[str, dict[str, str]]:
        while b"\r\n\r\n" not in self.data:
            if not self.more():
                raise ValueError("a header has no end")
        head, _, self.data = self.data.partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        return first, {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def take(self, size: int) -> bytes:
        parts, had = [], 0
        while had < size:
            if not self.data and not self.more():
                raise ValueError("a record is shorter than its length")
            parts.append(self.data[:size - had])
            self.data = self.data[size - had:]
            had += len(parts[-1])
        return b"".join(parts)

    def close(self) -> bytes:
        """Check the record's end; returns the bytes of the next member read so far."""
        while self.more():
            pass
        if self.data != b"\r\n\r\n":
            raise ValueError("a record is longer than its length")
        return self.unpacker.unused_data


def read_records(file) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record, in order; digests are verified."""
    rest = file.read(PIECE)
    while rest:
        member = _Member(file, rest)
        version, warc = member.head()
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        size, before = int(warc["content-length"]), member.seen()
        _, http = member.head()
        size -= member.seen() - before
        payload = member.take(size)
        if warc["warc-type"] == "response" and f"sha1:{digest(payload)}" != warc["warc-payload-digest"]:
            raise ValueError(f"digest mismatch in {warc['warc-record-id']}")
        rest = member.close() or file.read(PIECE)
        yield warc, http, payload


def write_archives(df: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z",
                   least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> DataFrame:
    """Write one record for each row; returns the archives' paths and record counts.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    largest id is written in full and the others refer to it; shorter payloads
    are always written in full. A null page has an empty payload; a null url is
    empty. Repeated rows (id included) are all written in full when theirs is
    the largest id. An empty table gives no archives.

    ``folder`` must be storage that all executors reach. Each task attempt
    writes a file of its own, and only those of finished tasks are listed, so a
    lost executor leaves at most an unlisted file.
    """
    pages = df.select(F.col(id_column).alias("id"), F.coalesce(url_column, F.lit("")).alias("url"),
                      F.coalesce(html_column, F.lit("")).alias("html"))
    # copies of a payload are found by digest alone; only their ids travel
    marked = pages.select("id", F.sha1(F.encode("html", "UTF-8")).alias("sha"),
                          F.octet_length("html").alias("size"))
    shared = (marked.where(F.col("size") >= least_bytes).groupBy("sha")
              .agg(F.max("id").alias("first"), F.min("id").alias("least"))
              .where("least < first").select("sha", "first"))
    revisits = (marked.where(F.col("size") >= least_bytes).join(shared, "sha")
                .where("id < first").select("id", F.col("first").alias("refers_to")).distinct())
    rows = pages.join(revisits, "id", "left").select(
        F.col("id").cast("string"), "url", F.encode("html", "UTF-8").alias("html"),
        F.col("refers_to").cast("string"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz"
        count, out = 0, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in batch.slice(at, 256).to_pylist():
                    if out is None:
                        store.create_dir(root, recursive=True)
                        out = store.open_output_stream(path, compression=None)
                    out.write(format_record(row["id"], row["url"], row["html"], row["refers_to"], date))
                    count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    listed = f"{folder}-files"
    map_batches(rows, write, WRITTEN).write.parquet(listed)
    return df.sparkSession.read.parquet(listed)


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the listed archives, one task to a few files, and verify every record.

    Returns the page id (text), url, ``payload_bytes`` and ``payload_digest`` of
    the full payload, ``record_type``, ``refers_to`` (the id of the page that
    holds a revisit's payload) and, if asked for, the stored ``payload``. A
    broken record stops the job with an error.
    """
    fields = READ if payloads else READ.removesuffix(", payload binary")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [f.split(" ")[0] for f in fields.split(", ")]
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            found: list[tuple] = []
            with store.open_input_stream(path, compression=None) as file:
                for warc, http, payload in read_records(file):
                    page = lambda key, warc=warc: warc[key][len("<urn:page:"):-1] if key in warc else None
                    found.append((page("warc-record-id"), warc["warc-target-uri"],
                                  int(http["content-length"]), warc["warc-payload-digest"][5:],
                                  warc["warc-type"], page("warc-refers-to"), payload)[:len(names)])
                    if len(found) == 256:
                        yield _batch(found, schema)
                        found = []
            if found:
                yield _batch(found, schema)

    tasks = files.sparkSession.sparkContext.defaultParallelism * 2
    return map_batches(files.select("path").repartition(tasks, "path"), read, fields)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def archive_folder(spark) -> str:
    """A new folder for archives, on the shared storage of the session."""
    return new_work_dir(spark, "warc")
