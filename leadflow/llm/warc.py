"""Web archives (WARC 1.1) written in parallel, the same files for the same pages.

Pages are sorted by id and cut into shards of about ``shard_bytes`` of payload,
where the running total of the sizes says so; one task writes a shard and rolls
to a new file whenever the compressed size reaches ``file_bytes``. Headers,
lengths and digests are made anew from the payload. Of pages with equal
payloads, the one with the largest id is stored in full and the others are
revisit records that point to it.

A task writes under a temporary name and renames the finished file. The
manifest, a table with one row per file, is written last, by Spark's own commit
protocol, and readers open only the files it names: attempts that were lost or
ran twice leave nothing that is read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.cells import with_running_total
from leadflow.llm.storage import stored

SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
#: Written to every record, so that files depend on the pages alone.
DATE = "2000-01-01T00:00:00Z"
_MANIFEST = "file string, shard int, records long, first_id long, last_id long, bytes long, sha256 string"
_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit of page ``refers_to`` carries headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c >= " ")  # a line break would end the header
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{_sha1(payload)}"),
        ("WARC-Block-Digest", f"sha1:{_sha1(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[3:3] = [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:page:{refers_to}>"),
        ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


class _File:
    """One archive in the making: gzip members under a temporary name."""

    def __init__(self, folder: str, name: str) -> None:
        self.system, root = fs.FileSystem.from_uri(folder)
        self.path, self.part = f"{root}/{name}", f"{root}/_temporary/{uuid.uuid4().hex}-{name}"
        self.system.create_dir(f"{root}/_temporary", recursive=True)
        self.out, self.name = self.system.open_output_stream(self.part, compression=None), name
        self.ids: list[int | None] = []
        self.size, self.digest = 0, hashlib.sha256()

    def add(self, page_id: int | None, data: bytes) -> None:
        packer = zlib.compressobj(4, wbits=31)
        packed = packer.compress(data) + packer.flush()
        self.out.write(packed)
        self.digest.update(packed)
        self.size += len(packed)
        self.ids.append(page_id)

    def finish(self, shard: int) -> tuple:
        self.out.close()
        self.system.move(self.part, self.path)
        return self.name, shard, len(self.ids), self.ids[0], self.ids[-1], self.size, self.digest.hexdigest()


def _writer(folder: str, file_bytes: int):
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        shard, out, count, refers = None, None, 0, (None, None)
        for batch in batches:
            for own, page_id, is_page, refers_to, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not is_page:  # stands before the page it belongs to
                    refers = (page_id, refers_to)
                    continue
                if out and (own != shard or out.size >= file_bytes):
                    yield out.finish(shard)
                    out, count = None, count + 1
                if own != shard:
                    shard, count = own, 0
                out = out or _File(folder, f"pages-{shard:06d}-{count:05d}.warc.gz")
                payload = (html or "").encode("utf-8", "surrogatepass")
                out.add(page_id, record(page_id, url, payload, refers[1] if refers[0] == page_id else None))
        if out:
            yield out.finish(shard)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _MANIFEST.split(", ")]
        types = [pa.string(), pa.int32(), *[pa.int64()] * 4, pa.string()]
        for row in files(batches):
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

    return run


def write_archives(
    pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under the new folder ``folder``; returns the manifest.

    NULL html is an empty payload. Rows that repeat an id are written each, and
    share whether they are revisits. Rows without an id come first and are
    always stored in full. ``folder`` is a URI or path that all executors reach.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sizes = stored(pages.select("page_id", F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest")), "payloads")
    named = sizes.filter("page_id IS NOT NULL")
    latest = stored(
        named.groupBy("digest", "bytes").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"),
        "repeated_payloads",
    )
    revisits = named.join(latest, ["digest", "bytes"]).filter("page_id != response").select("page_id", "response").distinct()
    per_id = named.groupBy("page_id").agg(F.sum("bytes").alias("bytes"))
    shards = with_running_total(per_id, ["page_id"], "bytes", "total").groupBy(
        F.floor(F.col("total") / shard_bytes).alias("shard")
    )
    # One number for every ``shard_bytes`` of the corpus.
    begins = np.array(sorted(r.first for r in shards.agg(F.min("page_id").alias("first")).collect()), np.int64)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(begins, ids, "right") - 1, 0))

    nothing = F.lit(None).cast("string")
    rows = pages.select("page_id", F.lit(True).alias("is_page"), F.lit(None).cast("long").alias("refers_to"), "url", "html").unionAll(
        revisits.select("page_id", F.lit(False), "response", nothing, nothing)
    )
    first = F.lit(int(begins[0]) if len(begins) else 0)  # for rows without an id
    dealt = rows.select(shard_of(F.coalesce("page_id", first)).alias("shard"), "*")
    sorted_rows = dealt.repartitionById(max(1, len(begins)), "shard").sortWithinPartitions("shard", "page_id", "is_page", "url", "html")
    sorted_rows.mapInArrow(_writer(folder, file_bytes), _MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    packer, parts, data = zlib.decompressobj(wbits=31), [], stream.read(1 << 20)
    while data:
        parts.append(packer.decompress(data))
        data = packer.unused_data if packer.eof else b""
        if packer.eof:
            yield b"".join(parts)
            packer, parts = zlib.decompressobj(wbits=31), []
        data = data or stream.read(1 << 20)
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(data: bytes) -> tuple:
    """(page_id, url, type, refers_to, payload size, payload digest, payload) of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{_sha1(block)}":
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])

    def page(field: str) -> int | None:
        number = fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    kind = fields["WARC-Type"]
    return (
        page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), size,
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload if kind == "response" else None,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest in ``folder`` names, each checked against its digest.

    A revisit has its payload's size and digest, but no payload.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [f.split()[0] for f in _RECORDS.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for part in batches:
            for name in part.column(0).to_pylist():
                rows: list[tuple] = []
                with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for data in _members(stream):
                        rows.append(parse(data))
                        if len(rows) == 500:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    return files.repartition(max(1, files.count()), "file").mapInArrow(run, _RECORDS)
