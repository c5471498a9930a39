"""Write web pages as WARC archives, index them, and read records back by range.

Archives are compressed record by record, so any record can be read on its own.
The index has two levels: capture lines sorted by reversed host name, packed
into compressed blocks, and a sparse directory with the first key of each block.
A lookup searches the directory, then one block, then reads one byte range.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.config import default_ranges, job_dir
from eventflow.llm.common import read, saved, small_or_plain

#: Payloads from this size on are stored once; later copies refer to the stored record.
SHARED_FROM = 1000
#: Captures per compressed index block.
BLOCK_LINES = 3000
#: Records are written in bundles of about so many bytes, and so many bundles to an archive file: 64 MB, of which a
#: task that reads records back holds one at a time.
BUNDLE_BYTES, FILE_BUNDLES = 4 << 20, 16
DATE = "2026-01-01T00:00:00Z"  #: capture time of pages that come without one

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The sort key of ``url``: its host reversed, then path and query, in lower case.

    A URL that cannot be taken apart is its own key.
    """
    plain = (url or "").strip().lower()
    try:
        parts = urlsplit(plain)
    except ValueError:  # an unclosed bracket, or a host that turns into another when normalised
        return plain
    host = parts.netloc.rsplit("@", 1)[-1].partition(":")[0]
    if not host:
        return plain
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _record_id(page: int | None) -> str:
    """A record id that holds the page's id."""
    digits = f"{(page or 0) & (1 << 64) - 1:016x}"
    return f"<urn:uuid:{digits[:8]}-{digits[8:12]}-8000-8000-0000000{int(page is None)}{digits[12:]}>"


def _page_of(record_id: str | None) -> int | None:
    if not record_id:
        return None
    digits = re.sub(r"[^0-9a-f]", "", record_id.partition("uuid:")[2])
    page = int(digits[:12] + digits[28:], 16)
    return None if digits[27] == "1" else page - (1 << 64) if page >> 63 else page


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the response with its payload, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + body + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of one uncompressed record; the payload is None for revisits."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.partition(": ")[::2] for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame) -> str:
    """Write one record per row of ``pages`` (page_id, url, html) and return the folder.

    Of equal payloads of SHARED_FROM bytes or more, the page with the largest id
    holds the payload and the others refer to it.  Null html is an empty page.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha1(payload.cast("binary"))
    shared = saved(
        pages.where(F.octet_length("html") >= SHARED_FROM)
        .groupBy(digest.alias("_digest"))
        .agg(F.max("page_id").alias("_holder"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .select("_digest", "_holder"),
        "shared-payloads",
    )
    rows = (
        pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest"))
        .join(small_or_plain(shared, 80), F.col("digest") == F.col("_digest"), "left")
        .select(
            "page_id", "url", F.col("payload").cast("binary").alias("payload"), "digest",
            F.expr("CASE WHEN NOT page_id <=> _holder THEN _holder END").alias("refers_to"),
        )
    )

    def bundles(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def bundle() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(held).removesuffix(b"\0")], pa.binary())], names=["bundle"])

        for batch in parts:
            for start in range(batch.num_rows):
                row = batch.slice(start, 1).to_pylist()[0]
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                raw = record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"])
                held.append(packer.compress(raw) + packer.flush())
                size += len(held[-1])
                if size >= BUNDLE_BYTES:
                    yield bundle()
                    held, size = [], 0
        if held:
            yield bundle()

    # Spark's own writer commits the files, on any storage.  It ends each row with a zero byte: the last byte of a
    # gzip member below 16 MB, taken off above, and padding that readers skip after a longer one.
    folder = job_dir(pages.sparkSession, "warc")
    written = rows.mapInArrow(bundles, "bundle binary").select(F.col("bundle").cast("string"))
    written.write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_BUNDLES).text(folder)
    return folder


def _members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of every compressed record."""
    at = 0
    while at < len(data):
        if data[at] == 0:
            at += 1
            continue
        reader = zlib.decompressobj(31)
        view = memoryview(data)[at : at + (1 << 20)]
        raw, fed = [reader.decompress(view)], len(view)
        while not reader.eof:
            view = memoryview(data)[at + fed : at + fed + (1 << 20)]
            if not len(view):
                raise ValueError("an archive ends within a record")
            raw.append(reader.decompress(view))
            fed += len(view)
        length = fed - len(reader.unused_data)
        yield at, length, b"".join(raw)
        at += length


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def write_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archives in ``folder``: ``first_key``, ``last_key`` and ``lines`` of each compressed block.

    Rows are in key order and the keys stand in columns of their own, so
    ``first_key`` and ``last_key`` are the sparse directory of the blocks.
    """

    def captures(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                keys, lines = [], []
                for offset, length, raw in _members(content.as_py()):
                    found = parse(raw)
                    found.pop("payload")
                    keys.append(url_key(found["url"]))
                    lines.append(json.dumps(found | {"file": path, "offset": offset, "length": length}))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(lines, pa.string())], names=["key", "line"])

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[str, str]] = []

        def block(rows: list[tuple[str, str]]) -> pa.RecordBatch:
            text = "\n".join(f"{key}\t{line}" for key, line in rows)
            columns = [[rows[0][0]], [rows[-1][0]], [zlib.compress(text.encode())]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.binary()))],
                names=["first_key", "last_key", "lines"],
            )

        for batch in parts:
            held += zip(batch.column("key").to_pylist(), batch.column("line").to_pylist())
            while len(held) >= BLOCK_LINES:
                yield block(held[:BLOCK_LINES])
                held = held[BLOCK_LINES:]
        if held:
            yield block(held)

    lines = saved(_files(spark, folder).mapInArrow(captures, "key string, line string"), "captures")
    ordered = lines.repartitionByRange(default_ranges(spark), "key", "line").sortWithinPartitions("key", "line")
    return saved(ordered.mapInArrow(packed, "first_key string, last_key string, lines binary"), "capture-index")


def lookup(index: DataFrame, url: str) -> list[dict]:
    """The captures of ``url``, newest archive line last.  Only blocks that can hold its key are read."""
    key = url_key(url)
    found = []
    for row in index.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).orderBy("first_key").collect():
        lines = zlib.decompress(row["lines"]).decode().split("\n")
        at = bisect.bisect_left(lines, f"{key}\t")
        while at < len(lines) and lines[at].startswith(f"{key}\t"):
            found.append(json.loads(lines[at][len(key) + 1 :]))
            at += 1
    return found


def fetch(spark: SparkSession, capture: dict) -> dict:
    """Read one capture's record by its byte range, from any storage that Spark reaches."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(capture["file"])
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(capture["offset"])
        data = bytes(stream.readNBytes(capture["length"]))
    finally:
        stream.close()
    return parse(zlib.decompress(data, 31))


def read_captures(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """Every capture in ``index``, cut from its archive by its byte range.

    Columns page_id, url, payload (null for revisits), payload_bytes,
    payload_digest (computed from the payload where there is one), record_type
    and refers_to.
    """

    def ranges(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for block in batch.column("lines").to_pylist():
                lines = [json.loads(x.rpartition("\t")[2]) for x in zlib.decompress(block).decode().split("\n")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in lines]) for k in ("file", "offset", "length")], names=["file", "offset", "length"]
                )

    spots = index.select("lines").mapInArrow(ranges, "file string, offset long, length long")
    # A file holds a bounded number of bytes, so its list of ranges is small.
    by_file = saved(spots.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("spots")), "ranges")
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def records(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for content, spots in zip(batch.column("content"), batch.column("spots").to_pylist()):
                data = content.as_buffer()
                for start in range(0, len(spots), 256):
                    found = []
                    for spot in spots[start : start + 256]:
                        row = parse(zlib.decompress(data[spot["offset"] : spot["offset"] + spot["length"]], 31))
                        if row["payload"] is not None:
                            row["payload_bytes"] = len(row["payload"])
                            row["payload_digest"] = hashlib.sha1(row["payload"]).hexdigest()
                        found.append(row)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names=names
                    )

    whole = _files(spark, folder).join(small_or_plain(by_file, 16 * F.size("spots")), F.col("path") == F.col("file"))
    return whole.select("content", "spots").mapInArrow(
        records,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then report every record as read back from the archives."""
    folder = write_archives(read(spark, base_dir, "pages").select("page_id", "url", "html"))
    index = write_index(spark, folder)
    return read_captures(spark, folder, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
