"""WARC archives written in shards: the same pages always give the same files.

Records are dealt out by ranges of page ids with about equal bytes and sorted, and
a task writes one range after another, starting a new file when the compressed size
is reached.  A file is written under a temporary name and moved when it is whole; two
attempts at a task make the same bytes under the same name.  The manifest, written
last, lists the files, and readers take only what it lists.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostelry.llm.common import materialize, read_table
from hostelry.session import work_folder

#: Payloads from this size on are stored once; later copies refer to them.
LEAST_SHARED = 1000
SHARD_BYTES = 64 * 2**20
#: Compressed; a shard's pages shrink to about a quarter or less and fill one or more files.
FILE_BYTES = 8 * 2**20
#: Id ranges that are weighed to find the shards' bounds.
CELLS = 16_384
#: Pages carry no time of their own, and the time of writing would change the files.
UNDATED = "1970-01-01T00:00:00Z"

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "path string, records long, bytes long, sha1 string"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
            "payload binary")


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps the headers and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": UNDATED,
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


class _File:
    """An archive that is being written; ``close`` gives it its name."""

    def __init__(self, folder: str, shard: int, number: int) -> None:
        self.store, root = fs.FileSystem.from_uri(folder)
        self.name = f"part-{shard:05d}-{number:05d}.warc.gz"
        self.final, self.path = f"{root}/{self.name}", f"{root}/_temporary/{self.name}.{uuid.uuid4().hex}"
        self.out, self.records, self.size, self.sha1 = self.store.open_output_stream(self.path, compression=None), 0, 0, hashlib.sha1()

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.out.write(packed)
        self.sha1.update(packed)
        self.records += 1
        self.size += len(packed)

    def close(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.store.move(self.path, self.final)
        return self.name, self.records, self.size, self.sha1.hexdigest()


def _shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """``pages`` with ``shard``: ranges of ids with about equal payload bytes, the same however the rows are dealt out.

    Ids with the smallest hashes bound the cells that are weighed, so cells are narrow where ids are dense.
    Pages without an id are spread over the cells by their address.
    """
    placed = pages.withColumn("place", F.coalesce("page_id", F.xxhash64("url")).cast("double"))
    picked = placed.select("place").distinct().orderBy(F.xxhash64("place"), "place").limit(CELLS - 1).collect()
    bounds = [-np.inf, *sorted(r.place for r in picked), np.inf]
    cells = Bucketizer(splits=bounds if picked else [-np.inf, 0.0, np.inf], inputCol="place", outputCol="cell").transform(placed)
    weights = np.zeros(CELLS + 1, np.int64)
    for i, n in cells.groupBy("cell").agg(F.sum(F.col("payload_bytes") + 1000)).collect():
        weights[int(i)] = n
    shards = ((np.cumsum(weights) - weights) // shard_bytes).astype(np.int32)
    return cells.withColumn("shard", F.element_at(F.lit(shards), F.col("cell").cast("int") + 1)).drop("place", "cell")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each page to the new ``folder`` and return the manifest.

    A task sorts and writes about ``shard_bytes`` of payload, and starts a new file once
    one holds ``file_bytes`` compressed.  Raise both for fewer and larger files.

    The payload is the page in UTF-8; a null one is empty.  Of equal payloads of at
    least ``LEAST_SHARED`` bytes the one with the largest id is stored and the others
    refer to it.  Pages without an id are always stored whole.  Repeated rows each
    get a record.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)
    body = F.coalesce(F.col(html), F.lit(""))
    source = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("html"),
                          F.octet_length(body).cast("long").alias("payload_bytes"), F.sha1(body.cast("binary")).alias("digest"))
    copies = materialize(source.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("digest")
                         .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    placed = _shards(source, shard_bytes)
    # Pages are shuffled once, to their shard.  What their copies refer to comes along as rows without a page, sorted first.
    links = placed.where(F.col("payload_bytes") >= LEAST_SHARED).select("shard", "digest").distinct().join(copies, "digest")
    none = F.lit(None).cast("string")
    rows = placed.select("shard", F.lit(True).alias("is_page"), "page_id", "url", "html", "digest").unionByName(
        links.select("shard", F.lit(False).alias("is_page"), F.col("first").alias("page_id"), none.alias("url"), none.alias("html"), "digest"))
    dealt = rows.repartition("shard").sortWithinPartitions("shard", "is_page", "page_id", "url", "digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, shard, number, done, stored = None, None, 0, [], {}
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:4]] + [batch.column(4), batch.column(5).to_pylist()]
            for at, is_page, page, uri, text, digest in zip(*columns, strict=True):
                if file and (at != shard or file.size >= file_bytes):
                    done.append(file.close())
                    file, number = None, number + 1
                if at != shard:
                    shard, number, stored = at, 0, {}
                if not is_page:
                    stored[digest] = page
                    continue
                first = stored.get(digest)
                refers_to = first if None not in (first, page) and page < first else None
                file = file or _File(folder, shard, number)
                file.add(warc_record(page, uri, text.as_py().encode("utf-8", "replace"), digest, refers_to))
        if file:
            done.append(file.close())
        names = ["path", "records", "bytes", "sha1"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done], schema=pa.schema(
            [("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())]))

    dealt.mapInArrow(write, _MANIFEST).write.json(f"{folder}/manifest")
    store.delete_dir(f"{root}/_temporary")
    return pages.sparkSession.read.schema(_MANIFEST).json(f"{folder}/manifest")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode("utf-8", "replace").rstrip("\r\n"), "")
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def _records(stream: gzip.GzipFile, payloads: bool) -> Iterator[tuple]:
    """The records of one archive; a payload that does not match its digest raises."""
    while stream.readline():
        head = _fields(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        stored = head["warc-type"] == "response"
        if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"the payload of {head['warc-record-id']} differs from its digest")
        number = {k: int(head[k]) if k in head else None for k in ("page-id", "refers-to-page-id")}
        yield (number["page-id"], head.get("warc-target-uri"), head["warc-type"], number["refers-to-page-id"], size, digest,
               payload if stored and payloads else None)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives that the manifest in ``folder`` lists, a file to a task."""
    names = StructType.fromDDL(_RECORDS).names
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def table(records: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                with store.open_input_stream(f"{root}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for record in _records(stream, payloads):
                        held.append(record)
                        size += len(record[-1] or b"") + 100
                        if size > 2**22:
                            yield table(held)
                            held, size = [], 0
                if held:
                    yield table(held)

    files = spark.read.schema(_MANIFEST).json(f"{folder}/manifest").select("path")
    return files.repartition("path").mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page under the shared work folder and list the records read back."""
    folder = work_folder(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
